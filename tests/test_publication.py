"""Repaired deliveries, replaced tickers and editions of the golden master. All rows are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

from secmdm.operators import publication
from secmdm.plans import jobs


def test_deliveries_get_the_golden_identifiers(spark):
    master = spark.createDataFrame([("1", "H", "v", None, "A", "I", ""), ("1", "H", "v", None, "A", "I", ""), ("2", "H", "v", None, "B", "I", "S"), ("3", "H", "v", None, "", None, None)],
                                   "ingest_id string, source_record_hash string, vendor string, date date, cusip string, isin string, sedol string")
    found = spark.createDataFrame([("A", "I", None, "E"), ("B", "I", "S", "E")], "cusip string, isin string, sedol string, entity_id string")
    golden = spark.createDataFrame([("E", "A", "I", "S")], "entity_id string, cusip string, isin string, sedol string")
    got = sorted((tuple(r)[0], *tuple(r)[4:]) for r in publication.repair_identifiers(master, found, golden).collect())
    assert got == [("1", "E", "A", "I", "S", ["sedol"])] * 2 + [("2", "E", "A", "I", "S", ["cusip"]), ("3", None, None, None, None, [])]


def test_old_tickers_lead_to_the_latest_one(spark):
    at = [datetime(2025, 8, day) for day in range(1, 31)]
    rows = [("E1", "01", at[0], "X LN"), ("E1", "01", at[0], "X LN"), ("E1", "02", at[1], "Y LN"), ("E1", "03", at[20], "Y LN"), ("E1", "04", at[25], "X L"), ("E1", "05", at[25], "X GR"),
            ("E2", "06", at[0], "X LN"), ("E2", "07", None, "Q"), ("E2", "08", at[25], ""), ("E3", "09", at[3], "Z"), ("E3", "10", at[18], "Z"), ("E4", "11", at[18], "N")]
    attached = spark.createDataFrame(rows, "entity_id string, ingest_id string, ingest_time timestamp, bloomberg_ticker string")
    got = {(r.entity_id, r.old_ticker): tuple(r)[2:] for r in publication.ticker_migration_map(attached, "2025-08-19T00:00:00Z").collect()}
    assert got == {("E1", "X LN"): ("X GR", "changed", at[0], 2), ("E1", "Y LN"): ("X GR", "changed", at[20], 1),
                   ("E2", "X LN"): (None, "open", at[0], 2), ("E3", "Z"): ("Z", "same", at[18], 1)}


def test_changes_lead_from_one_edition_to_the_next(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    cutoff = "2025-08-15T00:00:00Z"
    then = jobs._Entities(spark, folder, before=cutoff).edition.collect()
    edition = {r.entity_id: tuple(r)[1:] for r in then}
    changes = jobs.publish_golden_master(spark, folder, cutoff).collect()
    assert len(edition) == len(then) and len({r.master_id for r in changes}) == len(changes)
    later = {r.master_id: tuple(r)[1:] for r in spark.table("security_master.published_golden_master").collect()}
    for r in changes:
        values = tuple(r)[4:]
        if r.change == "merged":
            assert r.merged_into in later and values == (None,) * 9
            del edition[r.master_id]
            continue
        assert r.merged_into is None and (r.change == "added") == (r.master_id not in edition)
        if r.change == "changed":
            assert r.changed_columns == sorted(c for c, a, b in zip(publication.EDITION_COLUMNS, edition[r.master_id], values) if a != b) != []
        edition[r.master_id] = values
    assert edition == later and {r.change for r in changes} >= {"added", "changed"}
