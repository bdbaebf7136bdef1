"""Dashboard, ledger and data-quality reports equal their reference SQL run by DuckDB."""

import pytest

from haulbill.operators import dashboard, reviews
from haulbill.plans import billing, statements

from tests.conftest import assert_same_rows, duck

CASES = {
    "dashboard_scorecard": (billing.dashboard_scorecard, dashboard.SCORECARD_SQL),
    "monthly_trend": (billing.monthly_trend, dashboard.MONTHLY_TREND_SQL),
    "route_performance": (billing.route_performance, dashboard.ROUTE_PERFORMANCE_SQL),
    "margin_distribution": (billing.margin_distribution, dashboard.MARGIN_BY_COMPANY_SQL),
    "company_month_rollup": (billing.company_month_rollup, dashboard.COMPANY_MONTH_ROLLUP_SQL),
    "fuel_surcharge_monthly": (billing.fuel_surcharge_monthly, dashboard.FUEL_SURCHARGE_MONTHLY_SQL),
    "dispatch_commission_monthly": (billing.dispatch_commission_monthly, dashboard.DISPATCH_COMMISSION_MONTHLY_SQL),
    "driver_earnings_ranking": (billing.driver_earnings_ranking, dashboard.DRIVER_EARNINGS_RANKING_SQL),
    "top_lanes_per_company": (billing.top_lanes_per_company, dashboard.TOP_LANES_PER_COMPANY_SQL),
    "missing_dispatch_rate": (billing.missing_dispatch_rate, dashboard.MISSING_DISPATCH_RATE_SQL),
    "double_billed_loads": (billing.double_billed_loads, dashboard.DOUBLE_BILLED_LOADS_SQL),
    "cent_drift_loads": (billing.cent_drift_loads, dashboard.CENT_DRIFT_LOADS_SQL),
    "inactive_driver_loads": (billing.inactive_driver_loads, dashboard.INACTIVE_DRIVER_LOADS_SQL),
    "lane_month_tonnage": (billing.lane_month_tonnage, dashboard.LANE_MONTH_TONNAGE_SQL),
    "material_mix_monthly": (billing.material_mix_monthly, dashboard.MATERIAL_MIX_MONTHLY_SQL),
    "driver_activity_summary": (billing.driver_activity_summary, dashboard.DRIVER_ACTIVITY_SUMMARY_SQL),
    "statement_release_check": (statements.statement_release_check, reviews.RELEASE_CHECK_SQL),
    "restated_statements": (statements.restated_statements, reviews.RESTATED_STATEMENTS_SQL),
    "dropped_correction_impact": (statements.dropped_correction_impact, reviews.DROPPED_CORRECTIONS_SQL),
    "truck_daily_utilization": (billing.truck_daily_utilization, dashboard.TRUCK_DAILY_UTILIZATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_report_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = job(spark, base)
    con = duck(base)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    assert cols == got.columns
    assert_same_rows(got, rel.fetchall())
