"""Data-quality and rate reports equal their reference SQL run by DuckDB."""

import pytest

from haulbill.operators import quality
from haulbill.plans import quality as jobs, rates

from tests.conftest import assert_same_rows, duck

CASES = {
    "null_violations": (jobs.null_violations, quality.NULL_VIOLATIONS_SQL),
    "allowed_value_violations": (jobs.allowed_value_violations, quality.ALLOWED_VALUE_VIOLATIONS_SQL),
    "unique_violations": (jobs.unique_violations, quality.UNIQUE_VIOLATIONS_SQL),
    "unregistered_driver_loads": (jobs.unregistered_driver_loads, quality.UNREGISTERED_DRIVER_LOADS_SQL),
    "overlapping_rate_windows": (jobs.overlapping_rate_windows, quality.OVERLAPPING_RATE_WINDOWS_SQL),
    "fuel_index_coverage": (jobs.fuel_index_coverage, quality.FUEL_INDEX_COVERAGE_SQL),
    "registry_case_collisions": (jobs.registry_case_collisions, quality.REGISTRY_CASE_COLLISIONS_SQL),
    "orphan_dispatch_overrides": (jobs.orphan_dispatch_overrides, quality.ORPHAN_DISPATCH_OVERRIDES_SQL),
    "unmatched_company_names": (jobs.unmatched_company_names, quality.UNMATCHED_COMPANY_NAMES_SQL),
    "lane_rate_history": (rates.lane_rate_history, rates.LANE_RATE_HISTORY_SQL),
    "rate_card_as_of": (rates.rate_card_as_of, rates.RATE_CARD_TODAY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_report_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, base)
    rel = duck(base).execute(sql)
    assert [d[0] for d in rel.description] == got.columns
    assert_same_rows(got, rel.fetchall())
