"""Golden values by day, carried ids and suggested merges. All rows are made up for the tests."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from secmdm.operators import entities, history

ATTACHED = ("vendor string, ingest_time timestamp, date date, is_adr boolean, is_etf boolean, source_record_hash string, cusip string, isin string, "
            "sedol string, issuer_name string, share_class string, sector_code string, region string, entity_id string")
START = date(2025, 8, 1)


def _timeline(random: Random):
    deliveries, comments = [], []
    for _ in range(120):
        day = random.choice([None, *range(2, 12)])
        at = None if day is None else datetime(2025, 8, 1, random.randrange(24)) + timedelta(days=day)
        entity = random.choice("AB")
        pick = lambda *values: random.choice(values)
        deliveries.append((pick("bloomberg", "factset", "other"), at, at and at.date(), pick(True, False, None), None, f"H{entity}", pick("1", "2", ""), "I", None,
                           pick("x", "y", "z", None), pick("c", "d"), pick("S", "T"), "US", entity))
    for i in range(40):
        attribute = random.choice(["issuer_name", "is_adr", "sector_code", "cusip"])
        value = random.choice(["True", "false", "odd"]) if attribute == "is_adr" else random.choice(["x", "new", None])
        at = random.choice([None, datetime(2025, 8, 1, 5) + timedelta(days=random.randrange(12))])
        comments.append((f"C{i:02}", random.choice(["HA", "HB", "HX"]), attribute, value, at, random.random() < 0.8))
    return deliveries, comments


def test_history_is_what_each_day_gives_by_itself(spark):
    deliveries, comments = _timeline(Random(5))
    attached = spark.createDataFrame(deliveries, ATTACHED).cache()
    said = spark.createDataFrame(comments, "comment_id string, source_record_hash string, attribute_name string, new_value string, comment_time timestamp, is_approved boolean")
    runs = history.golden_record_history(attached, said).collect()
    names = [*entities.GOLDEN_ATTRS, "is_adr", "is_etf"]
    for day in (START + timedelta(days=n) for n in range(2, 14, 2)):
        upto = attached.where(F.col("date") <= F.lit(day))
        golden = entities.golden_records(upto)
        replaced = {r.entity_id: r for r in entities.apply_overrides(golden, attached, said.where(F.to_date("comment_time") <= F.lit(day))).collect()}
        for row in golden.collect():
            for name in names:
                value = replaced[row.entity_id][name] if name in entities.OVERRIDE_ATTRS else row[name]
                value = str(value).lower() if isinstance(value, bool) else value
                found = [r for r in runs if (r.entity_id, r.attribute) == (row.entity_id, name) and r.valid_from <= day and (r.valid_to is None or day <= r.valid_to)]
                assert [r.value for r in found] == [value], (day, row.entity_id, name)
    for entity in "AB":
        for name in names:
            own = sorted((r for r in runs if (r.entity_id, r.attribute) == (entity, name)), key=lambda r: r.valid_from)
            assert own[-1].valid_to is None and own[0].valid_from == min(d[2] for d in deliveries if d[2] and d[-1] == entity)
            assert all(a.valid_to + timedelta(days=1) == b.valid_from and a.value != b.value for a, b in zip(own, own[1:]))
    assert {r.set_by for r in runs} == {"override", "deliveries"}


def test_history_moves_deliveries_not_their_single_attributes(spark):
    deliveries, comments = _timeline(Random(5))
    said = spark.createDataFrame(comments, "comment_id string, source_record_hash string, attribute_name string, new_value string, comment_time timestamp, is_approved boolean")
    plan = history.golden_record_history(spark.createDataFrame(deliveries, ATTACHED), said)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(entity_id#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\(entity_id#\d+, attribute#\d+, value#\d+", plan)


TUPLES = "cusip string, isin string, sedol string, entity_id string, rows long"


def test_ids_are_carried_on_by_the_largest_earlier_entity(spark):
    earlier = spark.createDataFrame([("1", "a", None, "E1", 2), ("2", "a", None, "E2", 3), ("3", "a", None, "E2", 1), ("4", "b", None, "E4", 4), ("5", "c", None, "E5", 1)], TUPLES)
    later = spark.createDataFrame([("1", "a", None, "E0", 5), ("2", "a", None, "E0", 3), ("3", "a", None, "E0", 1), ("4", "b", None, "E0", 4), ("0", "a", None, "E0", 9),
                                   ("5", "c", None, "E5", 1), ("9", "z", None, "E9", 1)], TUPLES)
    got = {r.entity_id: tuple(r)[1:] for r in history.carry_entity_ids(earlier, later).collect()}
    assert got == {"E0": ("E2", ["E1", "E4"], "merged"), "E5": ("E5", [], "kept"), "E9": ("E9", [], "new")}


def test_merges_lead_to_the_largest_related_entity(spark):
    found = spark.createDataFrame([("1", "a", "s", "E1", 5), ("1", "b", "t", "E2", 5), ("2", "b", "t", "E3", 9), ("3", "b", None, "E4", 1), ("4", None, "q", "E5", 1), ("5", "1", None, "E6", 1)], TUPLES)
    golden = spark.createDataFrame([("E1", 5, "Acme "), ("E2", 5, "acme"), ("E3", 9, None), ("E4", 1, "x"), ("E5", 1, "x"), ("E6", 1, "x")], "entity_id string, source_rows long, issuer_name string")
    got = {r.entity_id: tuple(r)[1:] for r in history.suggest_entity_merges(found, golden).collect()}
    assert got == {"E2": ("E3", ["isin", "sedol"], 5, 9, None), "E4": ("E3", ["isin"], 1, 9, None)}
