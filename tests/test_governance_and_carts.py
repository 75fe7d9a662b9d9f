"""Field catalogue, expiry of visitors and abandoned carts, against plain Python over the same rows."""

from __future__ import annotations

import ast
import json
from collections import Counter, defaultdict

import pyarrow.dataset as ds
import pytest

from tests.conftest import data_root
from tests.test_session_jobs import _action, _hits, _rows, _same, _totals, _whole
from webkpi import jobs
from webkpi.plans.privacy import _without
from webkpi.sources.store import VersionedFolder

EXPORTS = ["visit_batch_01", "visit_batch_02", "visit_batch_03"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def _walk(value, path, found):
    if isinstance(value, dict):
        for key, inner in value.items():
            kind = ("null" if inner is None else "boolean" if isinstance(inner, bool) else "object" if isinstance(inner, dict)
                    else "array" if isinstance(inner, list) else "string" if isinstance(inner, str) else "number")
            found[f"{path}.{key}"].add(kind)
            _walk(inner, f"{path}.{key}", found)
    elif isinstance(value, list):
        for inner in value:
            _walk(inner, path + "[]", found)


def test_field_catalogue(spark, folder):
    rows, filled, kinds = Counter(), Counter(), defaultdict(set)
    for row in _rows(folder, *EXPORTS):
        found = defaultdict(set)
        for column in ("device", "geoNetwork", "totals", "trafficSource", "hits", "customDimensions"):
            try:
                value = (ast.literal_eval if column in ("hits", "customDimensions") else json.loads)(row[column])
            except (ValueError, SyntaxError, TypeError):
                continue
            _walk(value, column, found)
        for path, own in found.items():
            key = row["batch"], path
            rows[key] += 1
            filled[key] += own != {"null"}
            kinds[key] |= own
    got = {(r.batch, r.path): r for r in jobs.field_catalogue(spark, folder).collect()}
    assert got.keys() == rows.keys() and got
    for key, r in got.items():
        assert (r.session_rows, r.filled_rows, r.kinds) == (rows[key], filled[key], sorted(kinds[key]))
    declared = {path: r.declared for (_, path), r in got.items()}
    assert declared["device.browser"] and declared["hits[].product[].productSKU"] and declared["trafficSource.adwordsClickInfo"]
    assert not any(d for path, d in declared.items() if path.startswith("trafficSource.adwordsClickInfo."))


def _visitor(value):
    return value.lstrip("0") or "0" if value and value.isascii() and value.isdigit() else value


def test_expired_visitors_leave_no_trace(spark, folder, tmp_path):
    tables = {name: _rows(folder, name) for name in [*EXPORTS, "cart_visits"]}
    months = defaultdict(list)
    for row in (r for rows in tables.values() for r in rows):
        if row["date"] is not None:
            months[_visitor(row["fullVisitorId"])].append(row["date"] // 10000 * 12 + row["date"] // 100 % 100)
    latest = max(max(m) for m in months.values())
    expired = {v for v, m in months.items() if v is not None and max(m) < latest - 14}
    assert expired
    out = str(tmp_path / "kept")
    expected = []
    for name, rows in tables.items():
        removed = [_visitor(r["fullVisitorId"]) for r in rows if _visitor(r["fullVisitorId"]) in expired]
        expected.append((name, len(rows) - len(removed), len(removed), len(set(removed))))
    for _ in range(2):  # a rerun replaces the saved tables
        _same(jobs.expire_inactive_visitors(spark, folder, out), expected)
    saved = VersionedFolder(spark, out).path()
    for name, rows in tables.items():
        kept = [tuple(v for k, v in r.items() if k != "batch") for r in rows if _visitor(r["fullVisitorId"]) not in expired]
        assert Counter(tuple(r.values()) for r in ds.dataset(f"{saved}/{name}", format="parquet", exclude_invalid_files=True).to_table().to_pylist()) == Counter(kept)


def test_abandoned_carts(spark, folder):
    visits = {r["sessionId"]: r for r in _rows(folder, "cart_visits")}
    last = {}
    for session, row in visits.items():
        hits = _hits(row)
        if not hits or row["fullVisitorId"] is None or row["date"] is None:
            continue
        begun = row["date"], int(hits[0]["hour"]), int(hits[0]["minute"]), session
        for at, hit in enumerate(hits):
            if _action(hit) not in ("3", "4", "5", "6"):
                continue
            for p in reversed(hit.get("product") or []):
                key = row["fullVisitorId"], p.get("productSKU")
                if key[1] is not None and p.get("isImpression") is not True and last.get(key, ((), ))[0] <= (*begun, at):
                    last[key] = (*begun, at), _action(hit), p.get("v2ProductName"), _whole(p.get("productPrice"), 64), row["date"]
    spent = defaultdict(list)
    for r in jobs.merge_batch_upsert(spark, folder).select("fullVisitorId", "totals").collect():
        revenue = _whole(_totals(r.asDict()).get("transactionRevenue"), 64)
        if revenue is not None:
            spent[r.fullVisitorId].append(revenue)
    expected = [(*key, name, price, day, sum(spent[key[0]]) if spent[key[0]] else None)
                for key, (_, action, name, price, day) in last.items() if action in ("3", "5")]
    assert expected
    _same(jobs.abandoned_carts(spark, folder), expected)


def test_expiry_sorts_no_rows(spark):
    rows = spark.createDataFrame([("07", "a"), ("8", "b"), (None, "c")], "fullVisitorId string, hits string")
    expired = spark.createDataFrame([("7", True)], "visitor string, expired boolean")
    kept = _without(rows, expired)
    assert sorted(r.hits for r in kept.collect()) == ["b", "c"]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
