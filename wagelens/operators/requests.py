"""Answering a whole table of filter requests with equi-joins.

A dashboard filter is an AND of IN-lists, where an empty list means "no filter
on this attribute". Rather than filtering postings once per request, postings
are first aggregated to partial sums at the grain of the filter attributes and
the output keys, then rolled up with grouping sets so that every combination of
"attribute filtered" / "attribute free" has its own rows. Each request is
exploded into the key combinations it selects (a free attribute becomes the
rolled-up key), and one equi-join on ``(_gid, key...)`` finds all partials a
request needs. Work grows with the number of distinct attribute combinations
and with the size of the requests' lists, never with postings x requests.

Null attribute values are in no list: they only reach requests through the
rolled-up (free) rows. Duplicate list entries are removed before exploding, so
no partial is counted twice.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GID = "_gid"
FREE = ""


def key_name(col: str) -> str:
    return f"_k_{col}"


def rolled_partials(
    fine: DataFrame, facet_cols: list[str], keep_cols: list[str], sums: list[str]
) -> DataFrame:
    """Roll ``fine`` up over every subset of ``facet_cols``, always keeping ``keep_cols``.

    ``fine`` must already be aggregated; its ``sums`` columns are additive. Output:
    ``_gid`` (bit i set when facet i is free), one ``_k_<col>`` key per facet (the
    value, or ``''`` when free), ``keep_cols`` and the summed ``sums``.
    """
    sets = []
    for mask in product([0, 1], repeat=len(facet_cols)):
        sets.append([c for c, free in zip(facet_cols, mask) if not free] + list(keep_cols))
    gid = sum((F.grouping(c) * (1 << i) for i, c in enumerate(facet_cols)), F.lit(0))
    aggs = [F.sum(s).alias(s) for s in sums] + [gid.cast("int").alias(GID)]
    rolled = fine.groupingSets(sets, *facet_cols, *keep_cols).agg(*aggs)
    out = rolled.select(
        GID,
        *[
            F.when(F.col(GID).bitwiseAND(1 << i) != 0, F.lit(FREE)).otherwise(F.col(c)).alias(key_name(c))
            for i, c in enumerate(facet_cols)
        ],
        *keep_cols,
        *sums,
    )
    # A null value kept as a filtered key can match no list: drop those rows.
    keep = F.lit(True)
    for c in facet_cols:
        keep = keep & F.col(key_name(c)).isNotNull()
    return out.where(keep)


def request_keys(requests: DataFrame, facets: dict[str, str], carry: list[str] | None = None) -> DataFrame:
    """Explode requests into the key combinations they select.

    ``facets`` maps a posting column to the request's list column (in the same
    order as ``facet_cols`` of :func:`rolled_partials`). An empty list selects the
    free key. ``carry`` columns of the request are kept on every key row.
    """
    carry = carry or []
    facet_cols = list(facets)
    gid = sum(
        (F.when(F.size(F.col(lst)) == 0, 1 << i).otherwise(0) for i, lst in enumerate(facets.values())),
        F.lit(0),
    )
    out = requests.select("request_id", *carry, *facets.values(), gid.cast("int").alias(GID))
    for c in facet_cols:
        lst = F.col(facets[c])
        choices = F.when(F.size(lst) == 0, F.array(F.lit(FREE))).otherwise(F.array_distinct(lst))
        out = out.withColumn(key_name(c), F.explode(choices))
    return out.drop(*[v for v in facets.values() if v not in carry])


def join_requests(keys: DataFrame, partials: DataFrame, facet_cols: list[str], extra_on: list[str] | None = None) -> DataFrame:
    """Equi-join request keys with rolled partials on ``_gid`` and the keys."""
    on = [GID, *[key_name(c) for c in facet_cols], *(extra_on or [])]
    return keys.join(partials, on)
