"""Analysis and report queries against brute-force pandas versions over the silver frames."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pandas as pd
import pytest

from table_checks import data_dir
from secmdm.operators import exposure, incident, quality, reports
from secmdm.plans import jobs
from secmdm.plans.feeds import Feeds

CAL = [date(2025, 5, 1) + timedelta(days=i) for i in range(190)]


def _nn(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v


@pytest.fixture(scope="module")
def feeds(spark):
    return Feeds(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def daily_pd(feeds):
    return feeds.daily.toPandas()


def test_spike_vs_baseline(feeds, daily_pd):
    got = {(r.region, r.sub_product): r for r in incident.spike_vs_baseline(feeds.daily).collect()}
    d = daily_pd[daily_pd.date.notna()]
    regions, subs = sorted(daily_pd.region.unique()), sorted(daily_pd.sub_product.unique())
    val = {(r.date, r.region, r.sub_product): r.identifier_conflict_events for r in d.itertuples()}
    for g in [(a, b) for a in regions for b in subs]:
        series = [(day, val.get((day, *g), 0)) for day in CAL]
        base = [v for day, v in series if date(2025, 8, 1) <= day <= date(2025, 8, 19)]
        mean = sum(base) / len(base)
        after = [(day, v) for day, v in series if day > date(2025, 8, 19)]
        peak = max(v for _, v in after)
        peak_day = min(day for day, v in after if v == peak)
        above = [day for day, v in after if v > 2.0 * mean]
        r = got[g]
        assert math.isclose(r.baseline_mean, mean) and r.peak_value == peak and r.peak_date == peak_day
        assert r.days_above == len(above)
        assert r.first_day_above == (min(above) if above else None)
        assert r.last_day_above == (max(above) if above else None)
        assert (r.peak_ratio is None) == (mean == 0)


def test_contribution_ranking(feeds, daily_pd):
    got = {(r.region, r.sub_product): r for r in incident.contribution_ranking(feeds.daily).collect()}
    d = daily_pd[(daily_pd.date >= date(2025, 8, 20)) & (daily_pd.date <= date(2025, 9, 12))]
    sums = d.groupby(["region", "sub_product"])[["duplicate_candidates", "adr_etf_mapping_issues"]].sum()
    assert set(got) == set(sums.index)
    tot_d, tot_m = sums.duplicate_candidates.sum(), sums.adr_etf_mapping_issues.sum()
    for k, row in sums.iterrows():
        r = got[k]
        assert r.duplicates == row.duplicate_candidates and r.mapping_issues == row.adr_etf_mapping_issues
        assert r.duplicate_rank == 1 + int((sums.duplicate_candidates > row.duplicate_candidates).sum())
        assert r.mapping_rank == 1 + int((sums.adr_etf_mapping_issues > row.adr_etf_mapping_issues).sum())
        if tot_d:
            assert math.isclose(r.duplicate_share, row.duplicate_candidates / tot_d)


def _scope_values(daily_pd):
    d = daily_pd[daily_pd.date.notna()]
    per = defaultdict(int)
    for r in d.itertuples():
        per[(r.date, r.region)] += r.identifier_conflict_events
        per[(r.date, "ALL")] += r.identifier_conflict_events
    return per


def test_change_window_means(feeds, daily_pd):
    got = {(r.change_date, r.vendor, r.change_type, r.scope_region, r.module): r
           for r in incident.change_window_means(feeds.gold_changes, feeds.daily).collect()}
    per = _scope_values(daily_pd)
    ch = feeds.gold_changes.where("change_date is not null").select(
        "change_date", "vendor", "change_type", "scope_region", "module").distinct().collect()
    assert len(got) == len(ch)
    for c in ch:
        s = (c.scope_region or "").strip().upper()
        s = s if s in ("EMEA", "US", "APAC") else "ALL"
        d0 = c.change_date.date()
        before = [per.get((d0 + timedelta(days=o), s), 0) for o in range(-7, 0) if d0 + timedelta(days=o) in CAL]
        after = [per.get((d0 + timedelta(days=o), s), 0) for o in range(0, 7) if d0 + timedelta(days=o) in CAL]
        r = got[tuple(c)]
        assert (r.before_mean is None) == (not before) and (r.after_mean is None) == (not after)
        if before:
            assert math.isclose(r.before_mean, sum(before) / len(before))
        if after:
            assert math.isclose(r.after_mean, sum(after) / len(after))


def test_daily_quality_with_changes(feeds, daily_pd):
    got = {r.date: r for r in incident.daily_quality_with_changes(feeds.daily, feeds.gold_changes).collect()}
    assert sorted(got) == CAL
    ch = feeds.gold_changes.toPandas()
    ch = ch[ch.change_date.notna()]
    for day in CAL[::7]:
        d = daily_pd[daily_pd.date == day]
        c = ch[ch.change_date.dt.date == day]
        r = got[day]
        assert r.conflicts == d.identifier_conflict_events.sum() and r.changes == len(c)
        keys = sorted({"|".join(str(v) for v in (x.vendor, x.change_type, x.scope_region, x.module) if _nn(v) is not None)
                       for x in c.itertuples()})
        codes = sorted({code for e in c.error_codes if _nn(e) for code in e.split(",") if code})
        assert r.change_keys == keys and r.error_codes == codes


def test_vendor_scope_error_codes(feeds):
    got = {(r.week_start, r.vendor, r.scope_region, r.code): (r.mentions, r.distinct_changes)
           for r in incident.vendor_scope_error_codes(feeds.changes).collect()}
    want, changes = Counter(), defaultdict(set)
    for r in feeds.changes.collect():
        for code in (r.error_codes or "").split(","):
            if code:
                k = (r.week_start, r.vendor, r.scope_region, code)
                want[k] += 1
                changes[k].add((r.change_time, r.change_type, r.module, r.notes))
    assert got == {k: (v, len(changes[k])) for k, v in want.items()}


def test_steward_override_summary(feeds):
    got = {(r.in_window, r.attribute_name, r.reason_code, r.approval_status): tuple(r[4:])
           for r in incident.steward_override_summary(feeds.comments).collect()}
    groups = defaultdict(list)
    for r in feeds.comments.collect():
        w = r.date is not None and date(2025, 8, 20) <= r.date <= date(2025, 9, 12)
        groups[(w, r.attribute_name, r.reason_code, r.approval_status)].append(r)
    want = {k: (len(v), len({x.source_record_hash for x in v if x.source_record_hash is not None}),
                len({x.user_id for x in v}), sum(1 for x in v if x.region == "EMEA")) for k, v in groups.items()}
    assert got == want


def test_exposure_by_sector_sums_to_impact(feeds):
    by_sector = exposure.exposure_impact_by_sector(feeds.holdings).toPandas()
    impact = feeds.impact.toPandas()
    impact = impact[(impact.date >= date(2025, 8, 20)) & (impact.date <= date(2025, 9, 12))]
    a = by_sector.groupby(["date", "region"]).misclassified_exposure_usd.sum()
    b = impact.groupby(["date", "region"]).misclassified_exposure_usd.sum()
    assert set(a.index) == set(b.index)
    for k in a.index:
        assert math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-6)


def test_exposure_materiality(feeds):
    bs = exposure.exposure_impact_by_sector(feeds.holdings)
    got = {(r.region, r.sector_code): r for r in exposure.exposure_materiality(bs, 1_000_000.0).collect()}
    p = bs.toPandas()
    window = [date(2025, 8, 20) + timedelta(days=i) for i in range(24)]
    for (reg, sec), g in p.groupby(["region", "sector_code"], dropna=False):
        vals = {d: v for d, v in zip(g.date, g.misclassified_exposure_usd)}
        series = [(d, vals.get(d, 0.0)) for d in window]
        peak = max(v for _, v in series)
        peak_day = min(d for d, v in series if v == peak)
        below = None
        for i, (d, _) in enumerate(series):
            if d > peak_day and all(v < 1_000_000.0 for _, v in series[i:]):
                below = d
                break
        r = got[(reg, _nn(sec))]
        assert r.peak_date == peak_day and math.isclose(r.peak_usd, peak) and r.below_from == below
        assert r.material == (peak >= 1_000_000.0)


def test_exposure_deduplicated_counts_each_row_once(feeds):
    h = feeds.holdings.dropDuplicates()
    same = exposure.exposure_impact(h).collect()
    dedup = exposure.exposure_impact_deduplicated(feeds.holdings).collect()
    assert sorted(map(tuple, same), key=str) == sorted(map(tuple, dedup), key=str)
    assert feeds.holdings.count() > h.count()


def test_reports_are_filtered_sorted_copies(feeds):
    d = reports.report_daily_conflicts(feeds.daily, feeds.spine).collect()
    keys = [(r.date, r.region, r.sub_product) for r in d]
    assert keys == sorted(keys) and all(date(2025, 8, 15) <= k[0] <= date(2025, 9, 15) for k in keys)
    expected = feeds.daily.where("date between '2025-08-15' and '2025-09-15'").count()
    assert len(d) == expected
    v = reports.report_vendor_changes(feeds.gold_changes).collect()
    assert all(r.scope_region == "Emea" and r.vendor in ("bloomberg", "moody's", "internal-mdm") for r in v)
    assert [r.change_date for r in v] == sorted(r.change_date for r in v)
    a = reports.report_vendor_changes_any_scope(feeds.gold_changes).collect()
    assert len(a) >= len(v) and any(r.scope_region == "Global" for r in a)
    s = reports.report_steward_overrides(feeds.comments, feeds.master).collect()
    m = Counter(r.source_record_hash for r in feeds.master.where("region = 'EMEA'").collect())
    c = feeds.comments.where("date between '2025-08-20' and '2025-09-12' and source_record_hash is not null").collect()
    assert len(s) == sum(m.get(x.source_record_hash, 0) for x in c)


def test_discordant_daily_counts_brute_force(feeds):
    m = feeds.master.toPandas()
    disc = set()
    for k, g in m.groupby(["date", "issuer_name", "share_class"], dropna=False):
        if any(len({v for v in g[f] if _nn(v) not in (None, "")}) > 1 for f in ("cusip", "isin", "sedol")):
            disc.add(tuple(_nn(x) for x in k))
    want = Counter()
    for r in m.itertuples():
        if (_nn(r.date), _nn(r.issuer_name), _nn(r.share_class)) in disc:
            want[(_nn(r.date), r.region, r.sub_product)] += 1
    got = {(r.date, r.region, r.sub_product): r.identifier_conflict_events
           for r in quality.quality_daily_discordant(feeds.master).collect()}
    assert {k: v for k, v in got.items() if v} == dict(want)


def test_sequence_of_jobs_reads_the_tables(spark):
    out = jobs.fk_coverage(spark, data_dir("sf0.001")).collect()
    assert {r.child_column for r in out} == {
        "constituents.etf_isin", "constituents.constituent_isin", "commentary.source_record_hash"}
