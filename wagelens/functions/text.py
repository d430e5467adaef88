"""Text helpers: white-space stripping, skill-list splitting, code-point sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when stripping employer names: the Unicode
# White_Space property plus the ASCII file, group, record and unit separators.
_WS_CLASS = r"[\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces...)."""
    return F.regexp_replace(_col(c), rf"(?U)^{_WS_CLASS}+|{_WS_CLASS}+$", "")


def skill_list_pieces(c: Column | str) -> Column:
    """Split a comma-separated list, keeping empty pieces, untrimmed.

    ``''`` is one empty piece; ``null`` stays null (no pieces). Explode this and
    apply ``trim_skill`` to the exploded column: trimming after the explode keeps
    the work in generated code, where a lambda over the array would not be.
    """
    c = _col(c)
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.split(c, ",", -1))


def trim_skill(c: Column | str) -> Column:
    """Trim U+0020 only from both ends of one piece of a skill list."""
    return F.trim(_col(c))


def code_point_sum(c: Column | str) -> Column:
    """Sum of the Unicode code points of a string (0 for the empty string).

    Splitting on the empty pattern yields whole code points (surrogate pairs
    stay together), and ``ascii`` returns the code point of a character.
    """
    return F.aggregate(F.split(_col(c), ""), F.lit(0).cast("long"), lambda acc, ch: acc + F.ascii(ch).cast("long"))
