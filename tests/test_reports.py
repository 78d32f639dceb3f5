"""The incident reports on hand-worked rows at the edges of their filters. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from secmdm.operators import reports

K = "date date, region string, sub_product string"


def _days(spark, days, columns, *values):
    return spark.createDataFrame([(d, "US", s, *values) for d in days for s in ("etf", "adr")], f"{K}, {columns}")


def test_reports_keep_their_days_and_order(spark):
    aug, sep = (lambda d: date(2025, 8, d)), (lambda d: date(2025, 9, d))
    spine = spark.createDataFrame([(d,) for d in (aug(15), aug(16), sep(15))], "date date")
    daily = _days(spark, [sep(15), aug(14), aug(15), aug(17), sep(16), None], "identifier_conflict_events long, duplicate_candidates long, adr_etf_mapping_issues long", 1, 2, 3)
    weekly = spark.createDataFrame([(datetime(2025, 8, d), "US", "etf", 1, 2, 3) for d in (25, 11, 18)],
                                   "week_start timestamp, region string, sub_product string, weekly_identifier_conflicts long, weekly_duplicate_candidates long, weekly_mapping_issues long")
    lineage = _days(spark, [aug(14), sep(15)], "lineage_completeness_pct double", 50.0)
    impact = _days(spark, [aug(19), aug(20), sep(12), sep(13)], "misclassified_exposure_usd double", 1.0)
    cumulative = _days(spark, [date(2025, 7, 31), aug(1), sep(30), date(2025, 10, 1)], "running_total_misclassified_usd double", 9.0)
    changes = spark.createDataFrame([
        (datetime(2025, 9, 15), "moody's", "Emea"), (datetime(2025, 9, 15, 1), "moody's", "Emea"), (datetime(2025, 8, 15), "bloomberg", "Emea"), (datetime(2025, 8, 15), "bloomberg", "Emea"),
        (datetime(2025, 8, 20), "factset", "Emea"), (datetime(2025, 8, 20), "bloomberg", "Global"), (None, "bloomberg", "Emea"),
    ], "change_date timestamp, vendor string, scope_region string").selectExpr("*", "'t' AS change_type", "'m' AS module", "'n' AS notes", "'' AS error_codes")

    rows = reports.all_reports(daily, weekly, lineage, changes, impact, cumulative, spine).collect()
    assert rows[0].__fields__ == list(reports.ALL_REPORTS_COLUMNS)
    pair = lambda name, day: [(name, day, "adr"), (name, day, "etf")]
    assert [(r["report"], r["date"] or r["week_start"] or r["change_date"], r["sub_product"]) for r in rows] == [
        *pair("report_cumulative_exposure", aug(1)), *pair("report_cumulative_exposure", sep(30)),
        *pair("report_daily_conflicts", aug(15)), *pair("report_daily_conflicts", sep(15)),
        *pair("report_daily_exposure", aug(20)), *pair("report_daily_exposure", sep(12)), *pair("report_lineage_trend", sep(15)),
        *[("report_vendor_changes", datetime(2025, *d), None) for d in ((8, 15), (8, 15), (9, 15))],
        ("report_weekly_mix", datetime(2025, 8, 18), "etf"), ("report_weekly_mix", datetime(2025, 8, 25), "etf"),
    ]
    any_scope = [(r["change_date"], r["scope_region"]) for r in reports.report_vendor_changes_any_scope(changes).collect()]
    assert any_scope[2:] == [(datetime(2025, 8, 20), "Global"), (datetime(2025, 9, 15), "Emea"), (datetime(2025, 9, 15, 1), "Emea")]


def test_overrides_are_reported_with_each_delivery_of_their_record(spark):
    comments = spark.createDataFrame([
        ("C1", "H1", datetime(2025, 8, 25), date(2025, 8, 25)), ("C2", "H2", datetime(2025, 8, 25), date(2025, 8, 25)),
        ("C3", "H1", datetime(2025, 7, 1), date(2025, 7, 1)), ("C4", "H9", datetime(2025, 8, 25), date(2025, 8, 25)),
    ], "comment_id string, source_record_hash string, comment_time timestamp, date date").selectExpr(
        "*", "'a' AS attribute_name", "'o' AS old_value", "'n' AS new_value", "'u' AS user_id", "'approved' AS approval_status", "'r' AS reason_code", "'EMEA' AS region", "true AS is_approved")
    master = spark.createDataFrame([("H1", date(2025, 8, 1), "EMEA", "adr"), ("H1", date(2025, 8, 2), "EMEA", "etf"), ("H2", date(2025, 8, 1), "US", "adr")],
                                   "source_record_hash string, date date, region string, sub_product string")
    got = reports.report_steward_overrides(comments, master).collect()
    assert len(got) == 2 and {r["sub_product"] for r in got} == {"adr", "etf"}
