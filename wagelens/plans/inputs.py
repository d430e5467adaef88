"""Shared inputs of the reports: postings, lookups and the views derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.economics import city_profile, median_split, unrounded_city_table
from ..operators.resolve import with_resolved_city
from ..operators.staging import clean_postings
from ..sources.tables import Lookups, load_lookups, load_postings, read_table


class Inputs:
    """Lazily loaded tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def raw_postings(self) -> DataFrame:
        """Postings exactly as stored (NaN kept)."""
        return self.table("postings")

    @cached_property
    def postings(self) -> DataFrame:
        """Postings with NaN salaries and ratings as nulls."""
        return load_postings(self.spark, self.folder)

    @cached_property
    def lookups(self) -> Lookups:
        return load_lookups(self.spark, self.folder)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_postings(self.postings)

    @cached_property
    def resolved_clean(self) -> DataFrame:
        lk = self.lookups
        return with_resolved_city(self.clean, lk.company_cities, lk.city_order)

    @cached_property
    def start_table(self) -> DataFrame:
        """The dashboard's start-up city table derived from postings (median split)."""
        return median_split(unrounded_city_table(self.postings, self.lookups.city_costs))

    @cached_property
    def profile(self) -> DataFrame:
        return city_profile(self.start_table)
