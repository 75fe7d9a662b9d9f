"""Frequent page sequences against a level-wise search; recommendations by what they promise."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.conftest import data_root
from tests.test_session_jobs import _action, _hits, _products, _rows
from webkpi import jobs
from webkpi.plans import recommendations
from webkpi.sources.store import VersionedFolder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def _follows(path, pages):
    rest = iter(path)
    return all(page in rest for page in pages)


def test_frequent_page_sequences(spark, folder):
    sessions = Counter()
    for row in _rows(folder, "visit_batch_01", "visit_batch_02"):
        hits = _hits(row) or []
        path = tuple(p for h in hits if h.get("type") == "PAGE" and (p := (h.get("page") or {}).get("pagePath")) is not None)
        if path:
            sessions[path, any(_action(h) == "6" for h in hits)] += 1
    least = sum(sessions.values()) * 2 / 100

    def held(pages):
        found = [(n, bought) for (path, bought), n in sessions.items() if _follows(path, pages)]
        return sum(n for n, _ in found), sum(n for n, bought in found if bought)

    pages = [(p,) for p in {p for path, _ in sessions for p in path} if held((p,))[0] >= least]
    level, expected = pages, []
    while level:
        level = [longer for shorter in level for (p,) in pages if held(longer := (*shorter, p))[0] >= least]
        expected += [(list(found), *held(found)) for found in level]
    got = jobs.frequent_page_sequences(spark, folder).collect()
    assert expected and sorted(map(tuple, got)) == sorted(expected)


def test_recommendations_are_new_to_the_visitor(spark, folder, tmp_path):
    viewed = defaultdict(set)
    for row in _rows(folder, "visit_batch_01", "visit_batch_02"):
        if row["fullVisitorId"] is not None:
            viewed[row["fullVisitorId"]] |= set(_products(_hits(row) or [], "2")) - {None}
    viewed = {visitor: skus for visitor, skus in viewed.items() if skus}
    catalog = set().union(*viewed.values())
    found = defaultdict(dict)
    for r in jobs.product_recommendations(spark, folder, str(tmp_path / "out")).collect():
        found[r.fullVisitorId][r.rank] = r.productSKU, r.score
    assert found.keys() == {v for v, skus in viewed.items() if skus != catalog}
    for visitor, ranked in found.items():
        skus = [sku for sku, _ in ranked.values()]
        assert sorted(ranked) == list(range(1, min(10, len(catalog - viewed[visitor])) + 1))
        assert len(set(skus)) == len(skus) and not set(skus) & viewed[visitor] and set(skus) <= catalog
        scores = [ranked[rank][1] for rank in sorted(ranked)]
        assert scores == sorted(scores, reverse=True)
    quality = {r.method: (r.held_back, r.found) for r in spark.read.parquet(VersionedFolder(spark, str(tmp_path / "out")).path() + "/quality").collect()}
    assert quality.keys() == {"recommended", "most viewed"}
    assert {n for n, _ in quality.values()} == {sum(len(skus) > 1 for skus in viewed.values())}


def test_recommendations_follow_groups_of_taste(spark):
    # Made up: two groups of visitors, each of which views its own ten products but for one.
    rows = [(f"{group}{v}", f"{group}-{p}", 3) for group in "ab" for v in range(30) for p in range(10) if p != v % 10]
    views = spark.createDataFrame(rows, "fullVisitorId string, productSKU string, sessions long")
    for at_once in (50_000, 7):
        best = recommendations.product_recommendations(views, most=1, products_at_once=at_once).collect()
        assert {(r.fullVisitorId, r.productSKU) for r in best} == {(f"{g}{v}", f"{g}-{v % 10}") for g in "ab" for v in range(30)}
    assert recommendations.product_recommendations(views.limit(0)).collect() == []
