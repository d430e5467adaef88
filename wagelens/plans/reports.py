"""Reports over one data folder: the mart, dashboard statistics, skills, trends, quality.

Each function takes ``(spark, folder)`` and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dashboard, economics, pay, quality, resolve, skill_demand, skills, staging, trends
from .inputs import Inputs


# --- staging views -----------------------------------------------------------

def clean_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings usable for pay statistics (salary and city present), eleven columns."""
    return Inputs(spark, folder).clean


def explode_skills(spark: SparkSession, folder: str) -> DataFrame:
    """One row per skill mention of every raw posting."""
    return staging.explode_skills(Inputs(spark, folder).postings)


def skill_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Skill mentions joined to clean postings by job id."""
    return staging.skill_facts(Inputs(spark, folder).postings)


def posting_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed posting dates with month and quarter labels."""
    return staging.posting_periods(Inputs(spark, folder).postings)


def quarantined_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that fail validation, with the reasons."""
    return staging.quarantine_postings(Inputs(spark, folder).raw_postings)


# --- cities ------------------------------------------------------------------

def city_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The city economics mart: rounded pay and rating per city and tier, with costs."""
    i = Inputs(spark, folder)
    return economics.city_mart(i.postings, i.lookups.city_costs)


def hidden_gems(spark: SparkSession, folder: str) -> DataFrame:
    """The five mart rows with the highest disposable income."""
    return economics.hidden_gems(city_mart(spark, folder))


def value_traps(spark: SparkSession, folder: str) -> DataFrame:
    """The five mart rows with the lowest disposable income."""
    return economics.value_traps(city_mart(spark, folder))


def resolved_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings with remote jobs placed in their employer's home city."""
    i = Inputs(spark, folder)
    return resolve.resolve_city(i.clean, i.lookups.company_cities, i.lookups.city_order)


def company_home_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Home city of every employer name seen in postings."""
    i = Inputs(spark, folder)
    return resolve.company_home_city(i.postings, i.lookups.company_cities, i.lookups.city_order)


def city_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One cost, tier and archetype profile per city, from the start-up city table."""
    return Inputs(spark, folder).profile


def role_city_disposable(spark: SparkSession, folder: str) -> DataFrame:
    """Disposable income by role and posting city."""
    i = Inputs(spark, folder)
    return economics.role_city_disposable(i.postings, i.lookups.city_costs)


def startup_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures at dashboard start."""
    i = Inputs(spark, folder)
    return economics.startup_kpis(i.postings, i.start_table)


# --- dashboard, per facet request ---------------------------------------------

def live_city_stats(spark: SparkSession, folder: str) -> DataFrame:
    """City statistics per facet request, resolved city and tier."""
    i = Inputs(spark, folder)
    return dashboard.live_city_stats(i.resolved_clean, i.table("facet_requests"), i.profile)


def archetype_city_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered jobs and pay per resolved city with the stored archetype."""
    i = Inputs(spark, folder)
    return dashboard.archetype_city_stats(i.resolved_clean, i.table("facet_requests"), i.profile)


def market_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures per facet request."""
    i = Inputs(spark, folder)
    return dashboard.market_kpis(i.resolved_clean, i.table("facet_requests"), i.profile)


def benchmark_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark salary per facet request: the filtered mean, else the overall mean."""
    i = Inputs(spark, folder)
    return dashboard.benchmark_salary(i.clean, i.table("facet_requests"))


def monthly_salary_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per facet request, month and work mode."""
    i = Inputs(spark, folder)
    return dashboard.monthly_salary_by_mode(i.clean, i.table("facet_requests"))


def city_savings_table(spark: SparkSession, folder: str) -> DataFrame:
    """The rounded, banded city table shown to users."""
    i = Inputs(spark, folder)
    return dashboard.city_savings_table(dashboard.unfiltered_city_stats(i.resolved_clean, i.profile))


def geocoded_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Unfiltered city statistics with map coordinates."""
    i = Inputs(spark, folder)
    return dashboard.geocode_cities(
        dashboard.unfiltered_city_stats(i.resolved_clean, i.profile), i.lookups.city_coords
    )


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct filter values per facet."""
    return dashboard.facet_values(Inputs(spark, folder).clean)


def hiring_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Postings volume and mean salary per trend request, period and split."""
    i = Inputs(spark, folder)
    return trends.hiring_trends(i.resolved_clean, i.table("trend_requests"))


# --- skills ------------------------------------------------------------------

def skill_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Per skill: mentions and rounded mean salary, best-paid first."""
    return skills.skill_pay(Inputs(spark, folder).postings)


def top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-paid skills."""
    return skills.top_skills(skills.paid_skills(Inputs(spark, folder).postings))


def skill_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per facet request and skill: mentions and mean salary."""
    i = Inputs(spark, folder)
    return skills.skill_stats(i.postings, i.table("facet_requests"))


def top_paying_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Per facet request, the fifteen best-paid skills with at least five mentions."""
    return skills.top_paying_skills(skill_stats(spark, folder))


def top_demand_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Per facet request, the fifteen most-mentioned skills."""
    return skills.top_demand_skills(skill_stats(spark, folder))


def skill_demand_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per facet request, the top-fifteen skills under one summing parent node."""
    return skills.skill_demand_rollup(top_demand_skills(spark, folder))


def default_role(spark: SparkSession, folder: str) -> DataFrame:
    """The job title with the most skill mentions."""
    return skills.default_role(Inputs(spark, folder).postings)


def role_skill_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per role and skill: mentions per hundred postings of the role."""
    return skills.role_skill_frequency(skills.role_skill_stats(Inputs(spark, folder).postings))


def core_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Per role, its ten most frequent skills."""
    return skills.core_skills(skills.role_skill_stats(Inputs(spark, folder).postings))


def niche_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Per role, its ten rarest repeated skills."""
    return skills.niche_skills(skills.role_skill_stats(Inputs(spark, folder).postings))


def premium_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Per role, its ten best-paid significant skills."""
    return skills.premium_skills(skills.role_skill_stats(Inputs(spark, folder).postings))


def skill_premium_over_average(spark: SparkSession, folder: str) -> DataFrame:
    """Per skill: mean salary of its mentions against the overall mean, in percent."""
    return skills.skill_premium_over_average(Inputs(spark, folder).postings)


# --- data quality ------------------------------------------------------------

def duplicate_job_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Job ids occurring more than once in the raw feed."""
    return quality.duplicate_job_ids(Inputs(spark, folder).raw_postings)


def current_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The current-postings table after merging every arrival (latest version per job)."""
    return quality.latest_versions(Inputs(spark, folder).raw_postings)


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per posting month, how many rows arrived a month or more after their posting date."""
    return quality.arrival_delays(Inputs(spark, folder).raw_postings)


def salary_band_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Salary quartiles per experience level and city."""
    return economics.salary_band_by_experience(Inputs(spark, folder).clean)


def skill_gap_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Core skills of a role that few postings of a city ask for."""
    return skills.skill_gap_by_city(Inputs(spark, folder).postings)


# --- pay and demand ------------------------------------------------------------

def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean postings with an implausible salary for their role and experience level."""
    return pay.salary_outliers(Inputs(spark, folder).clean)


def employer_pay_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Per employer, its pay against the market for the same roles and levels."""
    return pay.employer_pay_premium(Inputs(spark, folder).clean)


def pay_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarter, pay for an unchanged mix of roles, levels and cities, against the plain mean."""
    return pay.pay_index(Inputs(spark, folder).clean)


def skill_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Skills that postings ask for together, and how much more often than chance."""
    return skill_demand.skill_pairs(Inputs(spark, folder).postings)


def skill_demand_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarter and skill, the share of postings and its change since the quarter before."""
    return skill_demand.skill_demand_shift(Inputs(spark, folder).postings)


def hiring_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Hiring trends in order of time, with growth since the period before."""
    return trends.hiring_growth(hiring_trends(spark, folder))


def kpi_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures per facet request as display texts."""
    return dashboard.kpi_labels(market_kpis(spark, folder))
