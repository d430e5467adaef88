"""Which skills are asked for together, and which rise or fade from quarter to quarter.

Skills are exact texts, as in the skill mentions: ``''`` is a skill, and variants in
case or white space are separate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_posted_date
from ..functions.text import skill_list_pieces, trim_skill
from .staging import is_clean


def skill_pairs(postings: DataFrame) -> DataFrame:
    """Per pair of skills that a posting asks for: how many ask for both and for each, and the lift over chance.

    Each posting gives the pairs of its own list; they are counted within tasks
    before they are shuffled.
    """
    listed = postings.where(F.col("skills_required").isNotNull())
    skills = F.array_sort(F.array_distinct(F.transform(skill_list_pieces("skills_required"), trim_skill)))
    firsts = listed.select(skills.alias("skills")).select("skills", F.posexplode("skills").alias("at", "skill_a"))
    pairs = (
        firsts.select("skill_a", F.explode(F.slice("skills", F.col("at") + 2, F.size("skills"))).alias("skill_b"))
        .groupBy("skill_a", "skill_b")
        .agg(F.count(F.lit(1)).alias("postings_both"))
    )
    singles = firsts.groupBy("skill_a").agg(F.count(F.lit(1)).alias("postings_a"))
    total = listed.agg(F.count(F.lit(1))).scalar()
    return (
        pairs.join(singles, "skill_a")
        .join(singles.withColumnsRenamed({"skill_a": "skill_b", "postings_a": "postings_b"}), "skill_b")
        .select(
            "skill_a",
            "skill_b",
            "postings_both",
            "postings_a",
            "postings_b",
            (F.col("postings_both").cast("double") * total / (F.col("postings_a").cast("double") * F.col("postings_b"))).alias("lift"),
        )
    )


SKILL_PAIRS_SQL = """
WITH p AS (SELECT row_number() OVER () AS id, skills_required FROM postings WHERE skills_required IS NOT NULL),
s AS (SELECT DISTINCT id, trim(piece, ' ') AS skill
      FROM (SELECT id, unnest(CASE WHEN skills_required = '' THEN [''] ELSE string_split(skills_required, ',') END) AS piece FROM p)),
n AS (SELECT skill, count(*) AS n FROM s GROUP BY skill),
b AS (SELECT x.skill AS skill_a, y.skill AS skill_b, count(*) AS postings_both
      FROM s x JOIN s y ON x.id = y.id AND x.skill < y.skill GROUP BY ALL)
SELECT skill_a, skill_b, postings_both, a.n AS postings_a, c.n AS postings_b,
       postings_both::DOUBLE * (SELECT count(*) FROM p) / (a.n::DOUBLE * c.n) AS lift
FROM b JOIN n a ON a.skill = skill_a JOIN n c ON c.skill = skill_b
"""


def skill_demand_shift(postings: DataFrame) -> DataFrame:
    """Per quarter and skill: mentions per hundred clean postings, and the change since the quarter before.

    A skill that only the quarter before mentions is listed with no mentions. The
    change is null where the quarter before has no postings at all.
    """
    day = parse_posted_date("date_posted")
    dated = (
        postings.where(is_clean())
        .select((F.year(day) * 4 + F.quarter(day) - 1).alias("q"), "skills_required")
        .where(F.col("q").isNotNull())
    )
    totals = dated.groupBy("q").agg(F.count(F.lit(1)).alias("total"))
    counted = (
        dated.select("q", F.explode(skill_list_pieces("skills_required")).alias("skill"))
        .groupBy("q", trim_skill("skill").alias("skill"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Each count stands in its own quarter, and as the earlier figure in the next one.
    both = F.explode(
        F.array(
            F.struct(F.col("q").alias("q"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before")),
            F.struct((F.col("q") + 1).alias("q"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before")),
        )
    )
    shifts = counted.select("skill", both.alias("at")).groupBy("at.q", "skill").agg(
        F.sum("at.now").alias("mentions"), F.sum("at.before").alias("before")
    )
    earlier = totals.select((F.col("q") + 1).alias("q"), F.col("total").alias("total_before"))
    share = F.col("mentions") * 100.0 / F.col("total")
    label = F.concat(F.floor(F.col("q") / 4).cast("string"), F.lit("Q"), (F.col("q") % 4 + 1).cast("string"))
    return shifts.join(totals.join(earlier, "q", "left"), "q").select(
        label.alias("quarter"),
        "skill",
        "mentions",
        share.alias("share_pct"),
        (share - F.col("before") * 100.0 / F.col("total_before")).alias("change_points"),
    )


SKILL_DEMAND_SHIFT_SQL = """
WITH p AS (
  SELECT skills_required,
         CASE WHEN regexp_full_match(date_posted, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(date_posted, '%Y-%m-%d')::DATE END AS day
  FROM postings WHERE salary_lpa IS NOT NULL AND NOT isnan(salary_lpa) AND city IS NOT NULL),
d AS (SELECT year(day) * 4 + quarter(day) - 1 AS q, year(day) || 'Q' || quarter(day) AS quarter, skills_required
      FROM p WHERE day IS NOT NULL),
t AS (SELECT q, any_value(quarter) AS quarter, count(*) AS n FROM d GROUP BY q),
m AS (SELECT q, trim(piece, ' ') AS skill, count(*) AS n
      FROM (SELECT q, unnest(CASE WHEN skills_required = '' THEN [''] ELSE string_split(skills_required, ',') END) AS piece FROM d)
      GROUP BY ALL),
k AS (SELECT q, skill FROM m UNION SELECT q + 1, skill FROM m)
SELECT t.quarter, k.skill, coalesce(m.n, 0) AS mentions, coalesce(m.n, 0) * 100.0 / t.n AS share_pct,
       coalesce(m.n, 0) * 100.0 / t.n - CASE WHEN b.n IS NOT NULL THEN coalesce(p.n, 0) * 100.0 / b.n END AS change_points
FROM k JOIN t USING (q) LEFT JOIN t b ON b.q = k.q - 1
LEFT JOIN m ON m.q = k.q AND m.skill = k.skill LEFT JOIN m p ON p.q = k.q - 1 AND p.skill = k.skill
"""
