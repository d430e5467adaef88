"""The city economics mart as it stood at the end of each month.

A version of a posting counts from the month it arrives until a later month brings
another version of the same job. So each version enters the sums of its city once and
leaves them once, and running totals over the months give every month's mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import decimal_sum
from ..schemas import POSTING_COLUMNS
from ..sources.tables import nan_to_null
from .economics import MART_COLUMNS, mart_from_partials
from .staging import is_clean


def _versions(postings: DataFrame) -> DataFrame:
    """Each job's latest rows of every month with arrivals, from ``month`` until before ``until``; distinct rows once."""
    rows = postings.select(*POSTING_COLUMNS, F.trunc("ingested_at", "month").alias("month"))
    latest = rows.where("job_id is not null").groupBy("job_id", "month").agg(F.max("ingested_at").alias("ingested_at"))
    latest = latest.withColumn("until", F.lead("month").over(Window.partitionBy("job_id").orderBy("month")))  # a row a month at most
    marked = rows.join(latest.withColumn("_latest", F.lit(True)), ["job_id", "month", "ingested_at"], "left")
    return marked.where("job_id is null or _latest").drop("_latest").dropDuplicates(POSTING_COLUMNS)


def mart_history(postings: DataFrame, city_costs: DataFrame) -> DataFrame:
    """The mart over the latest versions of all jobs at each month's end, from the first arrival to the last."""
    clean = _versions(postings).where(is_clean()).withColumn("company_rating", nan_to_null("company_rating"))
    change = lambda month, sign: F.struct(F.col(month).alias("month"), F.lit(sign).alias("sign"))
    changes = clean.select("*", F.explode(F.array(change("month", 1), change("until", -1))).alias("change")).where("change.month is not null")
    sign, group = F.col("change.sign"), ["city", "location_tier"]
    signed = {
        "total_jobs": F.sum(F.when(F.col("job_id").isNotNull(), sign).otherwise(0)),
        "_sal_sum": decimal_sum(F.col("salary_lpa") * sign),
        "_sal_n": F.sum(sign),
        "_rat_sum": decimal_sum(F.coalesce("company_rating", F.lit(0.0)) * sign),
        "_rat_n": F.sum(F.when(F.col("company_rating").isNotNull(), sign).otherwise(0)),
    }
    monthly = changes.groupBy(*group, F.col("change.month").alias("month")).agg(*(total.alias(name) for name, total in signed.items()))

    # A month's totals hold until the group's next change.
    in_time = Window.partitionBy(*group).orderBy("month")
    last = postings.agg(F.trunc(F.max("ingested_at"), "month")).first()[0]
    stood = monthly.select(*group, "month", F.lead("month").over(in_time).alias("next"), *(F.sum(name).over(in_time).alias(name) for name in signed))
    end = F.coalesce(F.add_months("next", -1), F.lit(last))
    stood = stood.where("_sal_n > 0").withColumn("month", F.explode(F.sequence("month", end, F.expr("interval 1 month"))))
    per_month = mart_from_partials(stood.drop("next"), city_costs, "month")
    return per_month.select(F.date_format("month", "yyyy-MM").alias("month"), *MART_COLUMNS)
