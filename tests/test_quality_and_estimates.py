"""Quality checks, estimates, attribution and models against brute force or held-out data."""

from __future__ import annotations

import ast
import json
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from webkpi import jobs

CHECKS = ["null_visitor", "null_date", "null_channel", "bad_device", "bad_geo", "bad_totals", "bad_traffic",
          "bad_hits", "revenue_overflow", "revenue_not_whole", "revenue_without_transactions",
          "transactions_without_revenue"]


def _rows(folder, tables=("visit_batch_01", "visit_batch_02", "visit_batch_03")):
    out = []
    for b, t in enumerate(tables, start=1):
        out.extend((b, r) for r in pq.read_table(f"{folder}/{t}.parquet").to_pylist())
    return out


def _object(text):
    if text is None or text.strip() == "":
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _field(obj, key):
    v = obj.get(key) if obj else None
    return None if v is None else (v if isinstance(v, str) else json.dumps(v))


def _failing(row):
    totals = _object(row["totals"])
    revenue, transactions = _field(totals, "transactionRevenue"), _field(totals, "transactions")
    whole = revenue is not None and revenue.lstrip("-").isdigit() and revenue.count("-") <= 1 \
        and (revenue[0] == "-" or revenue[0].isdigit())
    try:
        hits = ast.literal_eval(row["hits"]) if row["hits"] is not None else None
    except Exception:
        hits = None
    return {
        "null_visitor": row["fullVisitorId"] is None,
        "null_date": row["date"] is None,
        "null_channel": row["channelGrouping"] is None,
        "bad_device": _object(row["device"]) is None,
        "bad_geo": _object(row["geoNetwork"]) is None,
        "bad_totals": totals is None,
        "bad_traffic": _object(row["trafficSource"]) is None,
        "bad_hits": not isinstance(hits, list),
        "revenue_overflow": whole and not revenue.startswith("-") and int(revenue) > 2147483647,
        "revenue_not_whole": revenue is not None and not whole,
        "revenue_without_transactions": revenue is not None and transactions is None,
        "transactions_without_revenue": transactions is not None and revenue is None,
    }


@pytest.fixture(scope="module")
def odd():
    return f"{data_root()}/odd"


def test_raw_session_validation(spark, odd):
    expected = Counter()
    totals = Counter()
    for b, row in _rows(odd):
        totals[b] += 1
        for name, bad in _failing(row).items():
            expected[(b, name)] += int(bad)
    got = {(r.batch, r.check): (r.failing_rows, r.total_rows) for r in jobs.raw_session_validation(spark, odd).collect()}
    assert len(got) == 36
    assert got == {(b, c): (expected[(b, c)], totals[b]) for b in (1, 2, 3) for c in CHECKS}


def test_quarantine_splits_rows_with_reasons(spark, odd):
    order = ["null_visitor", "null_date", "bad_device", "bad_geo", "bad_totals", "bad_traffic", "bad_hits"]
    expected = Counter()
    for b, row in _rows(odd):
        f = _failing(row)
        reasons = tuple(c for c in order if f[c])
        if reasons:
            expected[(b, row["fullVisitorId"], row["visitId"], reasons)] += 1
    quarantined = jobs.quarantine_bad_sessions(spark, odd)
    got = Counter((r.batch, r.fullVisitorId, r.visitId, tuple(r.reasons)) for r in quarantined.collect())
    assert got == expected
    run = quarantined.inputFiles()[0].split("/split/")[0]
    clean = jobs.clean_sessions(spark, run)
    assert clean.count() + quarantined.count() == len(_rows(odd))
    assert "reasons" not in clean.columns


def test_approximate_distinct_visitors_within_bounds(spark, odd):
    exact = {r.year: r.total_unique_visitors for r in jobs.retention_by_year(spark, odd).collect()}
    for r in jobs.approx_distinct_visitors_by_year(spark, odd).collect():
        truth = exact[r.year]
        limit = 5 if truth < 100 else 0.05 * truth
        assert abs(r.approx_visitors - truth) <= limit


def test_approximate_quartiles_rank_error(spark, odd):
    values = np.array(sorted(r.totalRevenue for r in jobs.revenue_by_visitor(spark, odd).collect()
                             if r.totalRevenue is not None), dtype=float)
    got = jobs.approx_visitor_revenue_quartiles(spark, odd).first()
    n = len(values)
    assert got["count"] == n and got["min"] == values.min() and got["max"] == values.max()
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
        ranks = np.nonzero(values == got[name])[0]
        assert len(ranks) and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1


def test_approx_top_pages_bounds(spark, odd):
    views = Counter()
    for r in jobs.decode_hits(spark, odd).where("type = 'PAGE' AND pagePath IS NOT NULL").select("pagePath").collect():
        views[r.pagePath] += 1
    total = sum(views.values())
    got = {r.pagePath: r.approx_pageviews for r in jobs.approx_top_pages(spark, odd).collect()}
    for path, count in views.items():
        if count >= 0.01 * total:
            assert path in got
    for path, est in got.items():
        assert views[path] >= 0.005 * total and abs(est - views[path]) <= 0.0025 * total


def _journeys(folder):
    sessions = defaultdict(list)
    for _, row in _rows(folder, ("visit_batch_01", "visit_batch_02")):
        if row["fullVisitorId"] is None or row["channelGrouping"] is None:
            continue
        t = _field(_object(row["totals"]), "transactions")
        conv = t is not None and t.lstrip("-").isdigit() and int(t) >= 1
        sessions[row["fullVisitorId"]].append((row["visitStartTime"], row["visitId"], row["channelGrouping"], conv))
    counts = Counter()
    converted = 0
    for visits in sessions.values():
        visits.sort(key=lambda s: (s[0], s[1]))
        path, done = [], False
        for _, _, ch, conv in visits:
            if not path or path[-1] != ch:
                path.append(ch)
            if conv:
                done = True
                break
        counts[("(start)", path[0])] += 1
        for a, b in zip(path, path[1:]):
            counts[(a, b)] += 1
        counts[(path[-1], "(conversion)" if done else "(null)")] += 1
        converted += done
    return counts, converted


def _absorb(counts, removed=None):
    states = sorted({a for a, _ in counts} | {b for _, b in counts})
    p = defaultdict(dict)
    out = Counter()
    for (a, b), n in counts.items():
        out[a] += n
    for (a, b), n in counts.items():
        p[a][b] = n / out[a]
    prob = {s: 0.0 for s in states}
    prob["(conversion)"] = 1.0
    for _ in range(5000):
        for s in states:
            if s in ("(conversion)", "(null)") or s == removed:
                continue
            prob[s] = sum(w * (0.0 if b == removed else prob[b]) for b, w in p[s].items())
    return prob["(start)"]


def test_markov_attribution_matches_brute_force(spark, odd):
    counts, converted = _journeys(odd)
    base = _absorb(counts)
    channels = sorted({a for a, _ in counts if a != "(start)"} | {b for _, b in counts
                                                                   if b not in ("(conversion)", "(null)")})
    effects = {c: 1 - _absorb(counts, c) / base for c in channels}
    total = sum(effects.values())
    got = {r.channel: (r.removal_effect, r.attributed_conversions)
           for r in jobs.markov_channel_attribution(spark, odd).collect()}
    assert set(got) == set(channels)
    for c in channels:
        assert got[c][0] == pytest.approx(effects[c], abs=1e-9)
        assert got[c][1] == pytest.approx(converted * effects[c] / total, abs=1e-6)


def test_purchase_model_beats_chance_on_held_out_sessions(spark):
    folder = f"{data_root()}/sf0.1"
    scored = jobs.purchase_propensity_model(spark, folder).collect()
    labels = np.array([r.label for r in scored])
    scores = np.array([r.purchase_probability for r in scored])
    assert labels.sum() > 0
    pos, neg = scores[labels == 1], scores[labels == 0]
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.75


def test_segments_and_forecast_cover_every_visitor(spark, odd):
    segments = jobs.visitor_kmeans_segments(spark, odd).collect()
    visitors = {r.fullVisitorId for r in jobs.visitor_lifetime_summary(spark, odd).collect()}
    assert {r.fullVisitorId for r in segments} == visitors
    assert len({r.segment for r in segments}) > 1
    forecast = jobs.visitor_revenue_forecast(spark, odd).collect()
    held = [r for r in forecast if r.held_out]
    assert held
    err = np.mean([abs(r.predicted_log_revenue - r.actual_log_revenue) for r in held])
    baseline = np.mean([abs(r.actual_log_revenue) for r in held])
    assert err <= baseline + 1e-9
