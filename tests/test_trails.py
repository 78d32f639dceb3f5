"""Crosswalk, vendor accuracy, conflict latency and error-code trails on hand-worked rows."""

from __future__ import annotations

from datetime import date, datetime

from secmdm.operators import entities, incident, quality

DAY = datetime(2025, 8, 4), datetime(2025, 8, 5), datetime(2025, 8, 8)

MASTER = ("ingest_id string, ingest_time timestamp, vendor string, cusip string, isin string, sedol string, "
          "issuer_name string, share_class string, sector_code string, region string, is_adr boolean, is_etf boolean, "
          "source_record_hash string")


def _deliveries(spark):
    # Made-up deliveries: two securities (C1 and C2) and one row without any identifier.
    return spark.createDataFrame([
        ("1", DAY[0], "bloomberg", "C1", "I1", "S1", "Acme", "common", "T", "US", False, False, "H1"),
        ("2", DAY[1], "factset", "C1", "I1", "S1", "Acme", "common", "T", "US", False, False, "H1"),
        ("2", DAY[1], "factset", "C1", "I1", "S1", "Acme", "common", "X", "US", False, False, "H1"),
        ("3", DAY[2], "factset", "C2", "I2", "S2", "Bolt", "common", "", "EMEA", False, False, "H1"),
        ("4", None, "bloomberg", "", None, None, "Bolt", "common", "T", "EMEA", False, False, "H2"),
        ("5", DAY[2], "bloomberg", "C2", "I2", "S2", "Bolt", "common", "T", "EMEA", False, False, None),
    ], MASTER)


def test_crosswalk_keeps_every_record_once(spark):
    master = _deliveries(spark)
    rows = {r.source_record_hash: tuple(r)[1:] for r in entities.entity_crosswalk(master, entities.resolve_entities(master)).collect()}
    assert rows == {
        "H1": ("C1|I1|S1", 2, "factset", DAY[0], DAY[2], 3),
        "H2": (None, 0, "bloomberg", None, None, 1),
    }


def test_vendor_accuracy_compares_filled_values_with_the_golden_record(spark):
    master = _deliveries(spark).selectExpr("*", "date_trunc('week', ingest_time) AS week_start")
    attached = entities.attach_entities(master, entities.resolve_entities(master))
    rows = entities.vendor_accuracy(entities.golden_records(attached), attached).collect()
    sector = {r.vendor: tuple(r)[3:] for r in rows if r.attribute == "sector_code"}
    assert sector == {"bloomberg": (2, 2, 2, 1.0, 1.0), "factset": (3, 2, 1, 2 / 3, 0.5)}
    assert len(rows) == 2 * len(entities.GOLDEN_ATTRS)


def test_conflicts_last_until_a_delivery_day_without_disagreement(spark):
    # Made-up days of one issuer: two discordant days, one without deliveries, then agreement.
    rows = [
        (1, "Acme", "US", "C1", "I1"), (1, "Acme", "US", "C2", "I2"), (1, "Acme", "EMEA", "C1", None),
        (2, "Acme", "US", "C1", "I1"), (2, "Acme", "US", "C3", ""), (4, "Acme", "US", "C1", "I1"),
        (1, None, "US", "C1", "I1"), (1, None, "US", "C2", "I1"), (None, "Acme", "US", "C1", "I9"), (None, "Acme", "US", "C5", "I8"),
    ]
    master = spark.createDataFrame(
        [(date(2025, 8, d) if d else None, n, "common", r, "shareclass", c, i, None) for d, n, r, c, i in rows],
        "date date, issuer_name string, share_class string, region string, sub_product string, cusip string, isin string, sedol string")
    got = {(r.date.day, r.issuer_name, r.region): (r.fields, r.rows, r.agreed_on and r.agreed_on.day, r.days_to_agree)
           for r in quality.conflict_resolution_latency(master).collect()}
    assert got == {
        (1, "Acme", "US"): (["cusip", "isin"], 2, 4, 3), (1, "Acme", "EMEA"): (["cusip", "isin"], 1, 4, 3),
        (2, "Acme", "US"): (["cusip"], 2, 4, 2), (1, None, "US"): (["cusip"], 2, None, None),
    }


def test_error_codes_are_followed_from_changes_to_comments(spark):
    # Made-up log entries and comments.
    entry = (DAY[0], "factset", "fix", "Us", "Sectors", "MDM-ID-3102, MDM-ID-3102 and MDM-SEC-0001")
    changes = spark.createDataFrame([entry, entry, (DAY[1], "bloomberg", *entry[2:5], "see xMDM-ID-31021"), (None, "bloomberg", *entry[2:5], None)],
                                    "change_time timestamp, vendor string, change_type string, scope_region string, module string, notes string")
    comments = spark.createDataFrame([(DAY[2], True, "MDM-ID-3102"), (None, None, "MDM-ID-3102"), (DAY[1], False, "MDM-ADR-7000"), (DAY[1], True, "mdm-id-3102")],
                                     "comment_time timestamp, is_approved boolean, reason_code string")
    got = {r.code: tuple(r)[1:] for r in incident.error_code_trail(changes, comments).collect()}
    assert got == {
        "MDM-ID-3102": (2, DAY[0], DAY[1], ["bloomberg", "factset"], 2, 1, DAY[2], DAY[2]),
        "MDM-SEC-0001": (1, DAY[0], DAY[0], ["factset"], 0, 0, None, None),
        "MDM-ADR-7000": (0, None, None, [], 1, 0, DAY[1], DAY[1]),
    }
