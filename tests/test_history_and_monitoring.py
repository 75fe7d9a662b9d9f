"""Session history, drill-down and monitoring, against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations
from math import isclose
from statistics import median

import pytest

from tests.conftest import data_root
from tests.test_session_jobs import _rows, _same, _totals, _whole
from webkpi import jobs
from webkpi.plans import history, monitoring
from webkpi.schemas import RAW_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def _day(row):
    try:
        return date(row["date"] // 10000, row["date"] // 100 % 100, row["date"] % 100)
    except (TypeError, ValueError):
        return None


def _stores(folder):
    """The distinct rows of the session store after each export."""
    held, stores = defaultdict(set), []
    for export in ("visit_batch_01", "visit_batch_02", "visit_batch_03"):
        found = defaultdict(set)
        for row in _rows(folder, export):
            found[row["fullVisitorId"], row["visitId"]].add(tuple(row[c] for c in RAW_COLUMNS))
        for key, versions in found.items():
            held[key] = versions | (held[key] if key[0] is None else set())
        stores.append(Counter(version for versions in held.values() for version in versions))
    return stores


def test_history_gives_the_store_after_every_export(spark, folder):
    stores = _stores(folder)
    saved = jobs.session_history(spark, folder)
    for export, store in enumerate(stores, 1):
        assert Counter(map(tuple, history.store_after(saved, export).collect())) == store
    expected = sum(len(b - a) for a, b in zip([Counter(), *stores], stores, strict=False))
    assert saved.count() == expected


def test_versions_that_return_and_exports_applied_twice(spark, tmp_path):
    def rows(*versions):
        return spark.createDataFrame([(v, t) for v, t in versions], "fullVisitorId string, totals string").selectExpr(
            "'Direct' channelGrouping", "'[]' customDimensions", "20170101 date", "'{}' device", "fullVisitorId", "'{}' geoNetwork",
            "'[]' hits", "'' socialEngagementType", "totals", "'{}' trafficSource", "5 visitId", "1 visitNumber", "5 visitStartTime")

    table = history.session_history(spark, str(tmp_path / "history"))
    exports = [rows(("a", "x"), ("a", "x"), (None, "x")), rows(("a", "y")), rows(("a", "x")), rows(("b", "x"))]
    for export, batch in enumerate(exports, 1):
        history.apply_export(table, batch, export)
        history.apply_export(table, batch, export)
    history.apply_export(table, exports[0], 1)
    got = {(r.fullVisitorId, r.totals, r.valid_from, r.valid_to) for r in table.read().collect()}
    assert got == {("a", "x", 1, 2), ("a", "y", 2, 3), ("a", "x", 3, None), (None, "x", 1, None), ("b", "x", 4, None)}


def test_cube_holds_every_subtotal(spark, folder):
    names = ["year", "channelGrouping", "deviceCategory", "country"]
    groups = defaultdict(list)
    for r in jobs.facts(spark, folder).select(*names, "fullVisitorId", "transactions", "revenue64").collect():
        for size in range(5):
            for kept in combinations(names, size):
                groups[",".join(kept) or "total", *(r[n] if n in kept else None for n in names)].append(r)

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    expected = [(*key, len(rows), len({r.fullVisitorId for r in rows} - {None}), total(r.transactions for r in rows),
                 total(r.revenue64 for r in rows)) for key, rows in groups.items()]
    _same(jobs.kpi_cube(spark, folder), expected)


def test_time_to_first_purchase(spark, folder):
    sessions = {}
    for row in _rows(folder, "visit_batch_01", "visit_batch_02"):
        if row["fullVisitorId"] is not None:
            sessions[row["fullVisitorId"], row["visitStartTime"], row["visitId"]] = row
    end = max(start for _, start, _ in sessions)
    visitors = {}
    for (visitor, start, _), row in sorted(sessions.items()):
        first = visitors.setdefault(visitor, [start, row["channelGrouping"], None])
        if first[2] is None and (_whole(_totals(row).get("transactions"), 64) or 0) >= 1:
            first[2] = start
    observed = defaultdict(list)
    for start, channel, bought in visitors.values():
        observed[channel].append((((bought or end) - start) // 86400, bought is not None))
    expected = {}
    for channel, found in observed.items():
        not_yet = 1.0
        for day in sorted({d for d, bought in found if bought}):
            at_risk, buyers = sum(d >= day for d, _ in found), sum(d == day and bought for d, bought in found)
            not_yet *= 1 - buyers / at_risk
            expected[channel, day] = at_risk, buyers, 1 - not_yet
    got = {(r.first_channel, r.day): (r.at_risk, r.first_purchases, r.bought_share) for r in jobs.time_to_first_purchase(spark, folder).collect()}
    assert got.keys() == expected.keys() and got
    for key, (at_risk, buyers, share) in expected.items():
        assert got[key][:2] == (at_risk, buyers) and isclose(got[key][2], share, abs_tol=1e-12)


def test_unusual_days(spark, folder):
    counts = Counter((r["channelGrouping"], _day(r)) for r in _rows(folder, "visit_batch_01", "visit_batch_02") if _day(r))
    first, last = min(d for _, d in counts), max(d for _, d in counts)
    expected = []
    for channel in {c for c, _ in counts}:
        for n in range(56, (last - first).days + 1):
            day = first + timedelta(n)
            past = [counts[channel, day - timedelta(7 * w)] for w in range(1, 9)]
            usual = median(past)
            spread = median(abs(p - usual) for p in past)
            expected.append((channel, int(day.strftime("%Y%m%d")), counts[channel, day], usual, spread,
                             abs(counts[channel, day] - usual) > 5 * max(spread, 1)))
    _same(jobs.unusual_days_by_channel(spark, folder), expected)


def test_rolling_active_visitors(spark, folder):
    seen = defaultdict(set)
    for row in _rows(folder, "visit_batch_01", "visit_batch_02"):
        if _day(row) and row["fullVisitorId"] is not None:
            for channel in ((row["channelGrouping"], False), (None, True)):
                seen[_day(row), *channel].add(row["fullVisitorId"])
    last, expected = max(d for d, *_ in seen), defaultdict(set)
    for (day, *channel), visitors in seen.items():
        for n in range(28):
            if day + timedelta(n) <= last:
                expected[int((day + timedelta(n)).strftime("%Y%m%d")), *channel] |= visitors
    got = {tuple(r)[:3]: r.approx_visitors for r in jobs.rolling_active_visitors(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, visitors in expected.items():
        assert abs(got[key] - len(visitors)) <= max(5, 0.05 * len(visitors))


def test_summaries_answer_any_range(spark, folder):
    summaries = monitoring.daily_visitor_summaries(jobs.raw_sessions(spark, folder))
    got = {r.channelGrouping: r.approx_visitors for r in monitoring.visitors_between(summaries, "2017-03-01", "2017-12-31").collect()}
    exact = defaultdict(set)
    for row in _rows(folder, "visit_batch_01", "visit_batch_02"):
        if row["fullVisitorId"] is not None and _day(row) and date(2017, 3, 1) <= _day(row) <= date(2017, 12, 31):
            exact[row["channelGrouping"]].add(row["fullVisitorId"])
    assert got.keys() == exact.keys()
    assert all(abs(got[c] - len(v)) <= max(5, 0.05 * len(v)) for c, v in exact.items())
