"""Lazy access to the raw and silver feeds under one base path.

Jobs read the raw tables with their declared schemas and derive silver frames on demand;
each frame is built once per ``Feeds`` object, so a job that needs the silver master twice
plans it from the same DataFrame and Spark can reuse the exchange.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from secmdm.functions.calendar import date_spine
from secmdm.operators import exposure, quality, silver
from secmdm.operators.reports import gold_vendor_changes
from secmdm.rules import DEFAULT_RULES, Rules
from secmdm.session import prepare
from secmdm.sources.raw import read_raw_table


class Feeds:
    def __init__(self, spark: SparkSession, base: str, rules: Rules = DEFAULT_RULES):
        prepare(spark)
        self.spark = spark
        self.base = base
        self.rules = rules

    def raw(self, name: str) -> DataFrame:
        return read_raw_table(self.spark, self.base, name)

    @cached_property
    def raw_master(self) -> DataFrame:
        return self.raw("raw_security_master_ingest")

    @cached_property
    def master(self) -> DataFrame:
        return silver.silver_security_master(self.raw_master, self.rules)

    @cached_property
    def constituents(self) -> DataFrame:
        return silver.silver_etf_constituents(self.raw("raw_etf_constituents"))

    @cached_property
    def changes(self) -> DataFrame:
        return silver.silver_vendor_change_log(self.raw("raw_vendor_change_log"), self.rules)

    @cached_property
    def comments(self) -> DataFrame:
        return silver.silver_steward_commentary(self.raw("raw_steward_commentary"))

    @cached_property
    def holdings(self) -> DataFrame:
        return silver.silver_holdings(self.raw("raw_holdings_report"))

    @cached_property
    def positions(self) -> DataFrame:
        return silver.silver_positions(self.raw("raw_position_report"))

    @cached_property
    def spine(self) -> DataFrame:
        return date_spine(self.spark, self.rules)

    @cached_property
    def daily(self) -> DataFrame:
        return quality.quality_daily(self.master)

    @cached_property
    def gold_changes(self) -> DataFrame:
        return gold_vendor_changes(self.changes)

    @cached_property
    def impact(self) -> DataFrame:
        return exposure.exposure_impact(self.holdings, self.rules)
