"""Declared schemas of the input tables. All fields are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POSTING_COLUMNS = [
    "job_id",
    "job_title",
    "company",
    "industry",
    "city",
    "location_tier",
    "experience_level",
    "work_mode",
    "salary_lpa",
    "company_rating",
    "date_posted",
    "skills_required",
    "ingested_at",
]

POSTINGS = StructType(
    [
        StructField("job_id", StringType()),
        StructField("job_title", StringType()),
        StructField("company", StringType()),
        StructField("industry", StringType()),
        StructField("city", StringType()),
        StructField("location_tier", StringType()),
        StructField("experience_level", StringType()),
        StructField("work_mode", StringType()),
        StructField("salary_lpa", DoubleType()),
        StructField("company_rating", DoubleType()),
        StructField("date_posted", StringType()),
        StructField("skills_required", StringType()),
        StructField("ingested_at", TimestampNTZType()),
    ]
)

CITY_COSTS = StructType(
    [
        StructField("city", StringType()),
        StructField("location_tier", StringType()),
        StructField("numbeo_index", DoubleType()),
        StructField("cost_of_living_index", DoubleType()),
        StructField("estimated_expenses_lpa", DoubleType()),
    ]
)

CITY_COORDS = StructType(
    [StructField("city", StringType()), StructField("lat", DoubleType()), StructField("lon", DoubleType())]
)

COMPANY_CITIES = StructType([StructField("company", StringType()), StructField("city", StringType())])

CITY_ORDER = StructType(
    [StructField("pos", IntegerType()), StructField("city", StringType()), StructField("is_default", BooleanType())]
)

_LIST = ArrayType(StringType())

SALARY_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("city", StringType()),
        StructField("experience_level", StringType()),
        StructField("industry", StringType()),
        StructField("work_mode", StringType()),
    ]
)

SEEKER_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("expected_salary", DoubleType()),
        StructField("industry", StringType()),
        StructField("work_mode", StringType()),
        StructField("job_titles", _LIST),
        StructField("experience_levels", _LIST),
    ]
)

TREND_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("cities", _LIST),
        StructField("industries", _LIST),
        StructField("split_by", StringType()),
        StructField("grain", StringType()),
        StructField("job_titles", _LIST),
        StructField("experience_levels", _LIST),
        StructField("work_modes", _LIST),
    ]
)

FACET_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("job_titles", _LIST),
        StructField("experience_levels", _LIST),
        StructField("work_modes", _LIST),
    ]
)

TABLES = {
    "postings": POSTINGS,
    "city_costs": CITY_COSTS,
    "city_coords": CITY_COORDS,
    "company_cities": COMPANY_CITIES,
    "city_order": CITY_ORDER,
    "salary_requests": SALARY_REQUESTS,
    "seeker_requests": SEEKER_REQUESTS,
    "trend_requests": TREND_REQUESTS,
    "facet_requests": FACET_REQUESTS,
}
