"""Positions, fund look-through and steward work on hand-worked rows. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from secmdm.operators import positions, stewards

D = [date(2025, 8, n) for n in range(32) if n]


def test_funds_are_opened_by_their_latest_basket(spark):
    held = spark.createDataFrame([
        (D[4], "F", 100.0), (D[9], "F", 100.0), (D[9], "F", 20.0), (D[9], "A", 7.0), (D[9], "G", None), (D[9], None, 3.0), (None, "F", 11.0), (D[30], "F", 90.0),
    ], "date date, isin string, exposure_usd double")
    baskets = spark.createDataFrame([
        ("1", "F", "A", D[5], 1.0), ("2", "F", "B", D[5], 1.0), ("2", "F", "B", D[5], 1.0), ("3", "F", "B", D[5], 2.0), ("4", "F", "Z", D[5], -1.0),
        ("5", "F", "Z", D[5], float("nan")), ("6", "F", None, D[5], 1.0), ("7", "F", "C", D[20], 0.5), ("8", "G", "A", D[1], 2.0), ("9", "F", "Z", None, 1.0),
    ], "constituent_id string, etf_isin string, constituent_isin string, date date, weight double")
    got = {(r.date, r.isin): tuple(r)[2:] for r in positions.fund_lookthrough_exposure(held, baskets).collect()}
    assert got == {
        (D[4], "F"): (100.0, 0.0, 0),  # before the first basket
        (D[9], "A"): (7.0, 30.0, 2), (D[9], "B"): (0.0, 90.0, 1), (D[9], None): (3.0, 0.0, 0), (None, "F"): (11.0, 0.0, 0), (D[30], "C"): (0.0, 90.0, 1),
    }


COMMENTS = ("comment_id string, source_record_hash string, attribute_name string, new_value string, approval_status string, is_approved boolean, "
            "comment_time timestamp, user_id string, reason_code string, week_start timestamp")


def comment(i, record, attribute, value, status, at, user="U"):
    return (i, record, attribute, value, status, status == "approved", at, user, "R", None)


def test_overrides_count_the_positions_since(spark):
    golden = spark.createDataFrame([("E1", "Acme", "common", "T", False), ("E2", "Bolt", None, "T", None)],
                                   "entity_id string, issuer_name string, share_class string, sector_code string, is_adr boolean")
    attached = spark.createDataFrame([("H1", "E1"), ("H2", "E2"), ("H2", "E1")], "source_record_hash string, entity_id string")
    comments = spark.createDataFrame([
        comment("1", "H1", "issuer_name", " ACME ", "approved", datetime(2025, 8, 5, 23)), comment("0", "H1", "issuer_name", "Old", "approved", datetime(2025, 8, 4)),
        comment("2", "H2", "is_adr", "True", "approved", datetime(2025, 8, 9)), comment("3", "H1", "sector_code", "X", "proposed", datetime(2025, 8, 9)),
    ], COMMENTS)
    held = spark.createDataFrame([("E1", "P", D[3], 1.0), ("E1", "P", D[4], 2.0), ("E1", "P", D[10], 4.0), ("E1", "Q", D[4], None), ("E1", "Q", None, 9.0)],
                                 "entity_id string, portfolio_id string, date date, exposure_usd double")
    got = {(r.entity_id, r.attribute): r for r in stewards.override_reporting_effect(golden, attached, comments, held).collect()}
    assert {k: (r.golden_value, r.new_value, r.changed, r.comment_id, r.positions, r.portfolios, r.exposure_usd) for k, r in got.items()} == {
        ("E1", "issuer_name"): ("Acme", " ACME ", False, "1", 3, 2, 6.0),
        ("E1", "is_adr"): ("false", "true", True, "2", 1, 1, 4.0),
        ("E2", "is_adr"): (None, "true", True, "2", 0, 0, 0.0),
    }


def test_review_queue_ranks_disputed_securities_by_exposure(spark):
    states = spark.createDataFrame([(f"H{i}", name, "common", sector) for i, (name, sector) in enumerate(
        [("Acme", "T"), ("Acme Plc", "X"), ("Bolt", "T"), ("Bold", ""), ("Core", "T"), ("Cora", None), ("Dune", "T"), ("Dune", "T")])],
        "source_record_hash string, issuer_name string, share_class string, sector_code string")
    crosswalk = spark.createDataFrame([(f"H{i}", f"E{i // 2}") for i in range(8)] + [("H99", "E0")], "source_record_hash string, entity_id string")
    comments = spark.createDataFrame([comment("1", "H0", "sector_code", "T", "approved", None), comment("2", "H99", "issuer_name", "T", "proposed", None)], COMMENTS)
    held = spark.createDataFrame([("E0", D[30], 5.001), ("E1", D[30], 5.0), ("E2", D[30], 9.0), ("E0", D[0], 99.0), ("E3", D[30], 99.0)], "entity_id string, date date, exposure_usd double")
    queue = stewards.steward_review_queue(states, crosswalk, comments, held)
    assert "collect_set" not in queue._jdf.queryExecution().optimizedPlan().toString()  # disputes are found once and stored
    got = sorted(tuple(r) for r in queue.collect())
    assert got == [("E0", "issuer_name", ["Acme", "Acme Plc"], 3, 1, 5.001, 2), ("E1", "issuer_name", ["Bold", "Bolt"], 2, 0, 5.0, 2), ("E2", "issuer_name", ["Cora", "Core"], 2, 0, 9.0, 1)]


def test_exposure_is_told_by_reported_and_golden_sector(spark):
    held = spark.createDataFrame([(D[1], "E1", "T", 5.0), (D[1], "E2", "T", 2.0), (D[1], "E1", "X", None), (D[1], None, "T", 1.0), (D[1], "E3", "T", 4.0), (None, "E1", "", 3.0)],
                                 "date date, entity_id string, sector_code string, exposure_usd double")
    golden = spark.createDataFrame([("E1", "US"), ("E2", "US"), ("E3", None)], "entity_id string, region string")
    decided = spark.createDataFrame([("E1", " t "), ("E2", "T"), ("E3", "")], "entity_id string, sector_code string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in positions.exposure_by_golden_sector(held, golden, decided).collect()}
    assert got == {(D[1], "US", "T", "T"): (2, 7.0, False), (D[1], "US", "X", "T"): (1, 0.0, True), (D[1], None, "T", None): (1, 1.0, False),
                   (D[1], None, "T", ""): (1, 4.0, False), (None, "US", "", "T"): (1, 3.0, False)}


def test_disputes_follow_the_approved_values(spark):
    at = [datetime(2025, 8, 20 + n // 3, 8 * (n % 3)) for n in range(12)]
    said = [("H1", "A", "approved", at[0]), ("H2", " a", "approved", at[1]), ("H1", "B", "approved", at[2]), ("H1", "b ", "approved", at[3]), ("H2", "A", "approved", at[4]),
            ("H1", "C", "approved", at[4]), ("H1", "c", "proposed", at[9]), ("H1", "D", "proposed", at[9]), ("H1", "E", "approved", None), ("H1", " ", "approved", at[11]),
            ("H9", "Z", "approved", at[11]), ("H1", None, "approved", at[11])]
    comments = [comment(f"{i:02}", record, "issuer_name", value, status, when, f"U{i % 3}") for i, (record, value, status, when) in enumerate(said)]
    comments += [comment("20", "H1", "share_class", "x", "proposed", at[1]), comment("21", "H2", "share_class", "y", "rejected", at[1]),
                 comment("22", "H1", "sector_code", "x", "approved", at[1]), comment("23", "H2", "sector_code", "X ", "rejected", at[1])]
    crosswalk = spark.createDataFrame([("H1", "E1"), ("H2", "E1"), ("H9", None)], "source_record_hash string, entity_id string")
    got = {r.attribute: tuple(r)[2:] for r in stewards.steward_disputes(spark.createDataFrame(comments, COMMENTS), crosswalk).collect()}
    assert got == {"issuer_name": (["a", "b", "c", "d", "e"], 9, 3, 3, "C", "05", 1), "share_class": (["x", "y"], 2, 1, 0, None, None, 1)}


def test_waits_run_from_the_latest_delivery_before_a_comment(spark):
    at = [datetime(2025, 8, 20, hour) for hour in range(24)]
    master = spark.createDataFrame([("H1", at[2]), ("H1", at[2]), ("H1", at[5]), ("H1", at[9]), ("H2", at[9]), (None, at[0]), ("H1", None)], "source_record_hash string, ingest_time timestamp")
    comments = spark.createDataFrame([comment("1", "H1", "a", "x", "approved", at[5]), comment("2", "H1", "a", "x", "proposed", at[4]), comment("3", "H1", "a", "x", None, at[20]),
                                      comment("4", "H2", "a", "x", "rejected", at[8]), comment("5", None, "a", "x", "odd", at[8]), comment("6", "H2", "a", "x", "approved", None, "V")], COMMENTS)
    got = {r.user_id: tuple(r)[2:] for r in stewards.steward_throughput(comments, master).collect()}
    assert got == {"U": (5, 1, 1, 1, 3, pytest.approx(13 / 3), 2.0), "V": (1, 0, 1, 0, 0, None, None)}
