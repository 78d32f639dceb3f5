"""Analysis queries against brute-force pandas versions on the smallest table set."""

from __future__ import annotations

from table_checks import data_dir
from pyspark.sql import functions as F

from secmdm.operators import incident, quality
from secmdm.plans import jobs
from secmdm.plans.feeds import Feeds


def _master_pd(spark, folder="sf0.001"):
    return Feeds(spark, data_dir(folder)).master.toPandas()


def test_identifier_discordance_brute_force(spark):
    m = Feeds(spark, data_dir("odd")).master
    got = {(r.date, r.issuer_name, r.share_class, r.field): (r.distinct_values, tuple(r.id_values), r.rows)
           for r in quality.identifier_discordance(m).collect()}
    pdf = m.toPandas()
    want = {}
    keys = ["date", "issuer_name", "share_class"]
    for k, g in pdf.groupby(keys, dropna=False):
        k = tuple(None if (v != v) else v for v in k)
        for field in ("cusip", "isin", "sedol"):
            vals = sorted({v for v in g[field] if v is not None and v == v and v != ""})
            if len(vals) > 1:
                want[(*k, field)] = (len(vals), tuple(vals), len(g))
    assert got == want


def test_weekly_totals_equal_daily_totals(spark):
    f = Feeds(spark, data_dir("odd"))
    d = f.daily.agg(*[F.sum(c) for c in ("identifier_conflict_events", "duplicate_candidates", "adr_etf_mapping_issues")]).first()
    w = quality.quality_weekly(f.daily).agg(*[F.sum(c) for c in (
        "weekly_identifier_conflicts", "weekly_duplicate_candidates", "weekly_mapping_issues")]).first()
    assert tuple(d) == tuple(w)


def test_discordant_conflicts_never_exceed_repeat_conflicts(spark):
    f = Feeds(spark, data_dir("odd"))
    a = {(r.date, r.region, r.sub_product): r.identifier_conflict_events for r in f.daily.collect()}
    b = {(r.date, r.region, r.sub_product): r.identifier_conflict_events
         for r in quality.quality_daily_discordant(f.master).collect()}
    assert a.keys() == b.keys() and all(b[k] <= a[k] for k in a)


def test_lineage_laws(spark):
    by_rows = jobs.build_lineage_completeness_by_record(spark, data_dir("odd"))
    f = Feeds(spark, data_dir("odd"))
    from secmdm.operators.lineage import lineage_completeness

    rows = {(r.date, r.region, r.sub_product): r.lineage_completeness_pct
            for r in lineage_completeness(f.master, f.comments).collect()}
    recs = {(r.date, r.region, r.sub_product): r.lineage_completeness_pct for r in by_rows.collect()}
    assert len(rows) == 190 * 9 and rows.keys() == recs.keys()
    assert all(0 <= v <= 100 for v in rows.values())
    assert all(recs[k] >= rows[k] for k in rows)


def test_change_lag_correlation_matches_numpy(spark):
    import numpy as np

    f = Feeds(spark, data_dir("sf0.01"))
    got = {(r.scope, r.lag): r.correlation for r in incident.change_conflict_lag_correlation(f.gold_changes, f.daily).collect()}
    series = {(r.date, r.scope): r.y for r in incident.scope_series(f.daily).collect()}
    days = sorted({d for d, _ in series})
    changes = f.gold_changes.where(F.col("change_date").isNotNull()).select(
        F.to_date("change_date").alias("d"), F.upper(F.trim("scope_region")).alias("s")).collect()
    for scope in ("EMEA", "US", "APAC", "ALL"):
        marked = {c.d for c in changes if c.s == scope or c.s not in ("EMEA", "US", "APAC")}
        x = np.array([1.0 if d in marked else 0.0 for d in days])
        y = np.array([float(series[(d, scope)]) for d in days])
        for lag in range(8):
            xs, ys = x[: len(days) - lag], y[lag:]
            want = None if xs.std() == 0 or ys.std() == 0 else float(np.corrcoef(xs, ys)[0, 1])
            g = got[(scope, lag)]
            assert (g is None and want is None) or abs(g - want) < 1e-9


def test_exposure_cumulative_ends_at_series_total(spark):
    from secmdm.operators.exposure import exposure_cumulative

    f = Feeds(spark, data_dir("odd"))
    totals = {(r.region, r.sub_product): r.t for r in f.impact.groupBy("region", "sub_product").agg(
        F.sum("misclassified_exposure_usd").alias("t")).collect()}
    last = {}
    for r in exposure_cumulative(f.impact).orderBy("date").collect():
        last[(r.region, r.sub_product)] = r.running_total_misclassified_usd
    assert totals.keys() == last.keys()
    assert all(abs(totals[k] - last[k]) < 1e-6 * max(1.0, abs(totals[k])) for k in totals)


def test_fk_coverage_law(spark):
    for r in jobs.fk_coverage(spark, data_dir("odd")).collect():
        assert r.null_rows + r.matched_rows + r.orphan_rows == r.child_rows


def test_vendor_shares_sum_to_one(spark):
    out = jobs.vendor_mix_daily(spark, data_dir("odd"))
    for r in out.groupBy("date").agg(F.sum("share").alias("s")).collect():
        assert abs(r.s - 1.0) < 1e-9


def test_approximate_counts_within_bounds(spark):
    base = data_dir("sf0.01")
    m = Feeds(spark, base).master
    exact = m.agg(F.count_distinct("source_record_hash").alias("r"),
                  F.count_distinct(F.concat_ws("|", "issuer_name", "share_class")).alias("k")).first()
    approx = jobs.approx_total_securities(spark, base).first()
    assert abs(approx.approx_records - exact.r) <= 0.02 * exact.r
    assert abs(approx.approx_issuer_classes - exact.k) <= 0.02 * exact.k


def test_count_once_never_exceeds_double_count(spark):
    f = Feeds(spark, data_dir("odd"))
    twice = {(r.date, r.region, r.sub_product): r.duplicate_candidates for r in f.daily.collect()}
    once = {(r.date, r.region, r.sub_product): r.duplicate_candidates
            for r in quality.quality_daily(f.master, count_once=True).collect()}
    assert twice.keys() == once.keys() and all(once[k] <= twice[k] for k in twice)
    pdf = f.master.toPandas()
    pdf = pdf[pdf.date.notna()]
    flagged = set()
    for field in ("isin", "cusip"):
        g = pdf[pdf[field].notna() & (pdf[field] != "")]
        for _, grp in g.groupby(["date", "region", "sub_product", field]):
            tickers = {t for t in grp.bloomberg_ticker if t is not None and t == t and t != ""}
            if len(tickers) > 1 and grp.vendor.nunique() > 1:
                flagged.update(grp.index)
    want = pdf.loc[sorted(flagged)].groupby(["date", "region", "sub_product"]).size().to_dict()
    assert {k: v for k, v in once.items() if v} == want


def test_daily_distinct_estimates_within_five_percent(spark):
    base = data_dir("sf0.01")
    f = Feeds(spark, base)
    exact = {(r.date, r.region, r.sub_product): (r.n, r.d) for r in f.master.groupBy("date", "region", "sub_product").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("source_record_hash").alias("d")).collect()}
    got = jobs.approx_daily_distinct_records(spark, base).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[(r.date, r.region, r.sub_product)]
        assert r.rows == n and abs(r.approx_records - d) <= 0.05 * d


def test_lineage_by_entity_key(spark):
    from secmdm.operators import entities
    from secmdm.operators.lineage import lineage_completeness

    f = Feeds(spark, data_dir("sf0.001"))
    attached = entities.attach_entities(f.master, entities.resolve_entities(f.master))
    mapping = entities.record_entities(attached)
    by_entity = lineage_completeness(attached, f.comments, record_key="entity_id", record_map=mapping,
                                     denominator="records").collect()
    assert len(by_entity) == 190 * 9 and all(0 <= r.lineage_completeness_pct <= 100 for r in by_entity)
    # With the hash passed as an explicit key the default result is unchanged.
    default = lineage_completeness(f.master, f.comments).collect()
    explicit = lineage_completeness(f.master, f.comments, record_key="source_record_hash").collect()
    assert sorted(map(tuple, default)) == sorted(map(tuple, explicit))
    # Entities group several vendor records, so more cells see two vendors.
    assert sum(r.lineage_completeness_pct for r in by_entity) > 0
