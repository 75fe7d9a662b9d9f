"""Jobs on journeys, products, governance and loading, against plain Python over the same rows."""

from __future__ import annotations

import ast
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.oracle import percent
from webkpi import jobs
from webkpi.plans import governance
from webkpi.plans.scorecard import REPORTS, refresh_scorecard
from webkpi.plans.warehouse import load_warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def _rows(folder, *tables):
    return [row | {"batch": int(t[-2:])} if t[-2:].isdigit() else row
            for t in tables for row in pq.read_table(f"{folder}/{t}.parquet").to_pylist()]


def _hits(row):
    try:
        hits = ast.literal_eval(row["hits"])
    except (SyntaxError, ValueError, TypeError):
        return None
    return hits if isinstance(hits, list) else None


def _action(hit):
    return (hit.get("eCommerceAction") or {}).get("action_type")


def _products(hits, action):
    return [p.get("productSKU") for h in hits if _action(h) == action for p in h.get("product") or []
            if p.get("isImpression") is not True]


def _totals(row):
    try:
        totals = json.loads(row["totals"])
    except (TypeError, ValueError):
        return {}
    return totals if isinstance(totals, dict) else {}


def _whole(value, bits=32):
    if value is None or not re.fullmatch(r"-?[0-9]+", str(value)):
        return None
    return int(value) if -(2 ** (bits - 1)) <= int(value) < 2 ** (bits - 1) else None


def _same(df, expected):
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def test_checkout_abandonment(spark, folder):
    added, left = Counter(), Counter()
    for row in _rows(folder, "cart_visits"):
        hits = _hits(row) or []
        for sku in set(_products(hits, "3")):
            added[sku] += 1
            left[sku] += not any(_action(h) == "6" for h in hits)
    assert added
    _same(jobs.checkout_abandonment_by_product(spark, folder),
          [(sku, n, left[sku], percent(left[sku], n)) for sku, n in added.items()])


def test_products_viewed_together(spark, folder):
    viewed, together = Counter(), defaultdict(Counter)
    for row in _rows(folder, "visit_batch_01", "visit_batch_02"):
        skus = set(_products(_hits(row) or [], "2")) - {None}
        viewed.update(skus)
        for a in skus:
            together[a].update(skus - {a})
    expected = [(a, rank, b, n, n / viewed[a]) for a, others in together.items()
                for rank, (b, n) in enumerate(sorted(others.items(), key=lambda o: (-o[1], o[0]))[:5], 1)]
    _same(jobs.products_viewed_together(spark, folder), expected)


def test_purchase_journeys(spark, folder):
    sessions = {}
    for row in _rows(folder, "visit_batch_01", "visit_batch_02"):
        if row["fullVisitorId"] is not None:
            sessions[row["fullVisitorId"], row["visitStartTime"], row["visitId"]] = row
    journey, expected = [], []
    for (visitor, start, visit), row in sorted(sessions.items()):
        if journey and journey[0][0] != visitor:
            journey = []
        journey.append((visitor, start, row["channelGrouping"]))
        if (_whole(_totals(row).get("transactions"), 64) or 0) >= 1:
            expected.append((visitor, visit, start, len(journey), start - journey[0][1], journey[0][2], row["channelGrouping"],
                             _whole(_totals(row).get("transactionRevenue"), 64)))
            journey = []
    assert expected
    _same(jobs.purchase_journeys(spark, folder), expected)


def test_automated_traffic(spark, folder):
    rows = _rows(folder, "visit_batch_01", "visit_batch_02")
    visits, bounces = Counter(), Counter()
    for row in rows:
        visits[row["fullVisitorId"]] += 1
        bounces[row["fullVisitorId"]] += _totals(row).get("bounces") in ("1", 1)
    automated = {v for v, n in visits.items() if v is not None and n >= 10 and 100 * bounces[v] >= 95 * n}
    by_channel = defaultdict(list)
    for row in rows:
        by_channel[row["channelGrouping"]].append(row)
    expected = []
    for channel, own in by_channel.items():
        others = [_totals(r) for r in own if r["fullVisitorId"] not in automated]
        sold = [n for t in others if (n := _whole(t.get("transactions"))) is not None]
        expected.append((channel, len(own), len(own) - len(others), percent(sum(sold) if sold else None, len(others)),
                         percent(sum(t.get("bounces") in ("1", 1) for t in others), len(others))))
    _same(jobs.automated_traffic_by_channel(spark, folder), expected)


def test_hits_and_totals(spark, folder):
    found = {(b, m): [0, 0, 0, 0] for b in (1, 2, 3) for m in governance.MEASURES}
    for row in _rows(folder, "visit_batch_01", "visit_batch_02", "visit_batch_03"):
        hits, totals = _hits(row), _totals(row)
        if hits is None:
            continue
        counts = len(hits), sum(h.get("type") == "PAGE" for h in hits), sum(_action(h) == "6" for h in hits)
        for measure, n in zip(governance.MEASURES, counts, strict=True):
            total, sums = _whole(totals.get(measure)) or 0, found[row["batch"], measure]
            found[row["batch"], measure] = [sums[0] + 1, sums[1] + (n != total), sums[2] + total, sums[3] + n]
    _same(jobs.hits_totals_reconciliation(spark, folder), [(*key, *sums) for key, sums in found.items()])


def test_pseudonyms_depend_on_the_key_alone(spark, folder):
    raw = jobs.raw_sessions(spark, folder)
    ids = [r.fullVisitorId for r in raw.select("fullVisitorId").distinct().collect()]

    def pseudonyms(key):  # keys made up for the test
        rows = raw.select("fullVisitorId", governance.pseudonym(raw["fullVisitorId"], key).alias("p")).distinct().collect()
        return {r.fullVisitorId: r.p for r in rows}

    first = pseudonyms(b"one")
    assert len(first) == len(set(first.values())) == len(ids) and first.get(None) is None
    assert pseudonyms(b"one") == first
    assert not set(pseudonyms(b"two").values()) & set(first.values()) - {None}
    saved = jobs.shareable_sessions(spark, folder, key=b"one")
    assert saved.count() == raw.count()
    assert {r.visitor for r in saved.select("visitor").distinct().collect()} == set(first.values())


def test_warehouse_tables(spark, folder, tmp_path):
    exports = jobs.all_batches(spark, folder)
    manifest = load_warehouse(spark, exports, str(tmp_path))
    counts = {(r.table_name, r.month): r.row_count for r in manifest.collect()}
    assert {(r.table_name, r.month): r.row_count for r in load_warehouse(spark, exports, str(tmp_path)).collect()} == counts

    by_table = Counter()
    for (table, _), n in counts.items():
        by_table[table] += n
    assert by_table["quarantine"] == jobs.quarantine_bad_sessions(spark, folder).count()
    bad = Counter(tuple(r[1:14]) for r in jobs.quarantine_bad_sessions(spark, folder).collect())
    good = {}
    for row in exports.collect():
        if tuple(row[1:14]) not in bad:
            versions = good.setdefault((row.fullVisitorId, row.visitId), {})
            versions.setdefault(row.batch, set()).add(tuple(row[1:14]))
    kept = [row for versions in good.values() for row in versions[max(versions)]]
    assert by_table["sessions"] == len(kept)
    at = exports.columns.index("hits") - 1
    assert by_table["hits"] == sum(len(ast.literal_eval(row[at])) for row in kept)


def test_refresh_lists_changed_figures(spark, folder):
    changes = {(r.report, r.item, r.measure): (r.before, r.after) for r in jobs.scorecard_refresh_changes(spark, folder).collect()}
    store = jobs._merged_store(spark, folder)
    expected = {}
    for name, (_, report) in REPORTS.items():
        old, new = ({r[0]: r.asDict() for r in report(jobs.sessions.session_facts(store.read(version=v))).collect()} for v in (0, 1))
        for item in old.keys() | new.keys():
            for measure in list((old.get(item) or new.get(item)))[1:]:
                before, after = (side.get(item, {}).get(measure) for side in (old, new))
                if before != after:
                    expected[name, None if item is None else str(item), measure] = before, after
    assert changes == expected


def test_refresh_tells_empty_names_from_missing_ones(spark, tmp_path):
    columns = ["channelGrouping", "date", "device", "fullVisitorId", "totals", "trafficSource"]

    def sessions(counts):
        rows = [(name, 20170101, "{}", str(i), "{}", "{}") for name, n in counts.items() for i in range(n)]
        return spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c == 'date' else 'string'}" for c in columns)).selectExpr(
            "*", "'[]' hits", "'{}' geoNetwork", "1 visitId", "1 visitNumber", "1 visitStartTime")

    changes = refresh_scorecard(spark, sessions({"": 5, None: 10}), sessions({"": 3, None: 4}), str(tmp_path / "reports")).collect()
    visits = {r.item: (r.before, r.after) for r in changes if (r.report, r.measure) == ("conversion_rate_by_channel", "total_visits")}
    assert visits == {"": (5, 3), None: (10, 4)}


def test_partition_count_changes_no_result(spark, folder):
    assert jobs.decode_hits(spark, folder, partitions=5).rdd.getNumPartitions() == 5
    _same(jobs.page_views_by_path(spark, folder, partitions=5), map(tuple, jobs.page_views_by_path(spark, folder).collect()))
