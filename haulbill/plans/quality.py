"""Data-quality report jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbill.operators import quality
from haulbill.sources.tables import load_table


def _tables(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    return {n: load_table(spark, base_dir, n) for n in names}


def null_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows missing a value their table requires."""
    return quality.null_violations(_tables(spark, base_dir, (
        "drivers", "rates", "fsc_rates", "dispatch_rates", "loads", "tickets")))


def allowed_value_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statement types and rate types outside their allowed lists."""
    return quality.allowed_value_violations(_tables(spark, base_dir, ("drivers", "rates")))


def unique_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated keys, registry driver names and ledger ticket numbers."""
    return quality.unique_violations(_tables(spark, base_dir, (
        "drivers", "rates", "fsc_rates", "dispatch_rates", "loads")))


def unregistered_driver_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger loads whose driver name is not in the registry."""
    t = _tables(spark, base_dir, ("loads", "drivers"))
    return quality.unregistered_driver_loads(t["loads"], t["drivers"])


def overlapping_rate_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rate rows of one lane and company whose windows overlap."""
    return quality.overlapping_rate_windows(load_table(spark, base_dir, "rates"))


def fuel_index_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days the fuel index leaves uncovered or covers more than once."""
    return quality.fuel_index_coverage(load_table(spark, base_dir, "fsc_rates"))


def registry_case_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry names equal apart from case."""
    return quality.registry_case_collisions(load_table(spark, base_dir, "drivers"))


def orphan_dispatch_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Driver-level dispatch rates that can never apply."""
    t = _tables(spark, base_dir, ("dispatch_rates", "drivers"))
    return quality.orphan_dispatch_overrides(t["dispatch_rates"], t["drivers"])


def unmatched_company_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price-table company names that match no registry company exactly."""
    t = _tables(spark, base_dir, ("rates", "dispatch_rates", "drivers"))
    return quality.unmatched_company_names(t["rates"], t["dispatch_rates"], t["drivers"])
