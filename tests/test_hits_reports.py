"""Hit-based reports against a brute-force Python computation over the same rows.

The brute force decodes each session's hits with ``ast.literal_eval`` and
counts with plain dictionaries; the Spark jobs must agree exactly.
"""

from __future__ import annotations

import ast
import codecs
import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.oracle import percent
from webkpi import jobs
from webkpi.operators.decode import hit_fields
from webkpi.plans import content
from webkpi.schemas import RAW_SCHEMA


def _sessions(folder):
    rows = []
    for table in ["visit_batch_01", "visit_batch_02"]:
        rows.extend(pq.read_table(f"{folder}/{table}.parquet").to_pylist())
    return rows


def _hits(text):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except Exception:
        return None
    return value if isinstance(value, list) else None


def _get(d, *keys):
    for k in keys:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


codecs.register_error("keep_escapes", lambda e: ("".join(f"%{b:02x}" for b in e.object[e.start:e.end]), e.end))


def _term(path):
    """The search term of a page path, decoded byte by byte."""
    found = re.match(r"/search\?q=([^&]*)", path or "")
    if not found:
        return None
    data = re.sub(rb"%([0-9A-Fa-f]{2})", lambda m: bytes([int(m[1], 16)]), found[1].replace("+", " ").encode())
    return data.decode("utf-8", "keep_escapes").strip().lower() or None


@pytest.fixture(scope="module")
def folder():
    return f"{data_root()}/odd"


@pytest.fixture(scope="module")
def decoded(folder):
    return [(r, _hits(r["hits"])) for r in _sessions(folder)]


def _pages(hits):
    return [h for h in hits if isinstance(h, dict) and h.get("type") == "PAGE"]


def test_page_views_by_path(spark, folder, decoded):
    views, sessions = Counter(), Counter()
    for _, hits in decoded:
        if not hits:
            continue
        keys = [(_text(_get(h, "page", "hostname")), _text(_get(h, "page", "pagePath"))) for h in _pages(hits)]
        views.update(keys)
        sessions.update(set(keys))
    got = {(r.hostname, r.pagePath): (r.pageviews, r.sessions)
           for r in jobs.page_views_by_path(spark, folder).collect()}
    assert got == {k: (views[k], sessions[k]) for k in views}


def test_exit_pages_and_transitions(spark, folder, decoded):
    views, exits, moves = Counter(), Counter(), Counter()
    for _, hits in decoded:
        if not hits:
            continue
        paths = [_text(_get(h, "page", "pagePath")) for h in _pages(hits)]
        views.update(paths)
        if paths:
            exits[paths[-1]] += 1
        moves.update(zip(paths, paths[1:]))
    got = {r.pagePath: (r.pageviews, r.exits, r.exit_rate) for r in jobs.exit_pages(spark, folder).collect()}
    assert got == {p: (views[p], exits[p], percent(exits[p], views[p])) for p in views}
    got_moves = {(r.from_path, r.to_path): r.transitions for r in jobs.next_page_transitions(spark, folder).collect()}
    assert got_moves == dict(moves)


def test_landing_pages_and_funnel(spark, folder, decoded):
    landing = defaultdict(lambda: [0, 0])
    reached = [0, 0, 0, 0, 0]
    for row, hits in decoded:
        if not hits:
            continue
        page = _text(_get(hits[0], "page", "pagePath"))
        try:
            bounced = json.loads(row["totals"]).get("bounces") == "1"
        except Exception:
            bounced = False
        landing[page][0] += 1
        landing[page][1] += int(bounced)
        codes = {_text(_get(h, "eCommerceAction", "action_type")) for h in hits}
        reached[0] += 1
        ok = True
        for i, code in enumerate(["2", "3", "5", "6"], start=1):
            ok = ok and code in codes
            reached[i] += int(ok)
    got = {r[0]: r[1:] for r in jobs.landing_page_bounce_rate(spark, folder).collect()}
    assert got == {page: (n, bounces, percent(bounces, n)) for page, (n, bounces) in landing.items()}
    funnel = sorted(jobs.ecommerce_funnel(spark, folder).collect())
    assert [(r.sessions, r.rate) for r in funnel] == [(n, percent(n, base)) for base, n in zip(reached, reached[1:])]


def test_hourly_profile_and_search_terms(spark, folder, decoded):
    hours, searches, searching = Counter(), Counter(), Counter()
    for _, hits in decoded:
        if not hits:
            continue
        for h in hits:
            hour = _text(_get(h, "hour"))
            hour = int(hour) if hour is not None and hour.lstrip("-").isdigit() else None
            hours[(hour, _text(_get(h, "type")))] += 1
        terms = [_term(_text(_get(h, "page", "pagePath"))) for h in _pages(hits)]
        terms = [t for t in terms if t]
        searches.update(terms)
        searching.update(set(terms))
    got = {(r.hour, r.type): r.hits for r in jobs.hourly_hit_profile(spark, folder).collect()}
    assert got == dict(hours)
    got_terms = {r.term: (r.searches, r.sessions) for r in jobs.site_search_terms(spark, folder).collect()}
    assert got_terms == {t: (searches[t], searching[t]) for t in searches}


def test_search_terms_of_made_up_paths(spark):
    terms = {"%C3%A9%FFx": "é%ffx", "+A%20b+": "a b", "%zz%2": "%zz%2", "É%c3%89&x=1": "éé", "%E2%82": "%e2%82", "++": None, "%C3+%A9": "%c3 %a9"}
    got = Counter(r.term for r in content.site_search_terms(_made_up(
        spark, *[[{"type": "PAGE", "page": {"pagePath": f"/search?q={q}"}}] for q in terms])).collect())
    assert got == Counter(t for t in terms.values() if t)
    assert [_term(f"/search?q={q}") for q in terms] == list(terms.values())


def _made_up(spark, *hit_lists):
    """Sessions with made-up hits, numbered by ``visitId``."""
    rows = [dict.fromkeys(RAW_SCHEMA.names) | {"visitId": i, "hits": repr(hits)} for i, hits in enumerate(hit_lists)]
    return spark.createDataFrame([tuple(r.values()) for r in rows], RAW_SCHEMA)


def _expected_hit(h):
    page, action = ({k: v for k, v in _get(h, name).items()} if isinstance(_get(h, name), dict) else {}
                    for name in ("page", "eCommerceAction"))
    flags = [h.get(k) if isinstance(h.get(k), bool) else None for k in ("isEntrance", "isExit")]
    return (*(_text(h.get(k)) for k in ("hitNumber", "time", "hour", "minute", "type")), *flags,
            *(_text(page.get(k)) for k in ("pagePath", "hostname", "pageTitle")), _text(action.get("action_type")))


def test_decoded_hits_match_the_literal(spark, folder, decoded):
    expected = Counter((row["fullVisitorId"], row["visitId"], row["visitStartTime"], i, *_expected_hit(h))
                       for row, hits in decoded for i, h in enumerate(hits or [], start=1))
    assert Counter(map(tuple, jobs.decode_hits(spark, folder).collect())) == expected


def test_hits_with_values_of_other_kinds(spark):
    hits = [
        {"type": "PAGE", "hour": 5, "time": True, "minute": 1.5, "isEntrance": "yes", "isExit": 1, "page": {"pagePath": ["a", {"b": None}]}},
        {"type": "PAGE", "page": 7, "eCommerceAction": {"action_type": 2}},
        {"type": "EVENT", "page": ["x"], "eCommerceAction": "6", "isExit": True},
        {"type": None, "page": {"pageTitle": "a\xa0b ", "hostname": ""}, "other": {"deep": [1]}},
        {},
    ]
    got = hit_fields(_made_up(spark, hits)).orderBy("hit_index").collect()
    assert [r[4:] for r in got] == [_expected_hit(h) for h in hits]


def test_products_match_the_literal(spark, folder, decoded):
    rows, views, viewing, names, shown, places = Counter(), Counter(), Counter(), defaultdict(Counter), Counter(), defaultdict(list)
    for row, hits in decoded:
        viewed = set()
        for i, h in enumerate(hits or [], start=1):
            for j, p in enumerate(_get(h, "product") or [], start=1):
                sku, name, kind, price, listed, place = (_text(p.get(k)) for k in (
                    "productSKU", "v2ProductName", "v2ProductCategory", "productPrice", "productListName", "productListPosition"))
                impression = p.get("isImpression")
                rows[row["fullVisitorId"], row["visitId"], row["visitStartTime"], i, j, sku, name, kind, price, impression, listed, place] += 1
                if impression is True:
                    shown[listed, sku] += 1
                    places[listed, sku] += [int(place)] if re.fullmatch(r"-?[0-9]+", place or "") else []
                elif _text(_get(h, "eCommerceAction", "action_type")) == "2":
                    views[sku] += 1
                    viewed.add(sku)
                    if name is not None:
                        names[sku][name] += 1
        viewing.update(viewed)
    assert views and shown
    assert Counter(map(tuple, jobs.decode_hit_products(spark, folder).collect())) == rows
    top = {sku: min(names[sku], key=lambda n: (-names[sku][n], n), default=None) for sku in views}
    assert {r.productSKU: (r.product_name, r.detail_views, r.sessions) for r in jobs.product_detail_views_by_sku(spark, folder).collect()} == {
        sku: (top[sku], views[sku], viewing[sku]) for sku in views}
    got = {(r.productListName, r.productSKU): (r.impressions, r.avg_position) for r in jobs.product_impressions_by_sku(spark, folder).collect()}
    assert got == {key: (n, pytest.approx(sum(places[key]) / len(places[key])) if places[key] else None) for key, n in shown.items()}


def test_sessions_without_detail_views_are_left_out_before_decoding(spark):
    # Made-up hits texts, with the action type written in every way that a literal allows.
    product = "'product': [{'productSKU': 'a', 'v2ProductName': 'A'}, {'productSKU': None}]"
    views = ["{'action_type': '2'}", '{"action_type"\n:\t"2"}', "{'action_type':2}", "{'action_type': '\\x32'}",
             "{'action\\x5ftype': '2', 'step': '1'}", "{'action_type': '3', 'action_type': '2'}"]
    others = ["{'action_type': '3'}", "{'action_type': '20'}", "{'action_type': None, 'step': '2'}", "{}", "None"]
    texts = [f"[{{'eCommerceAction': {action}, {product}}}]" for action in views * 2 + others]
    texts += [None, "", "[]", "[{'eCommerceAction': {'action_type': '2'}}]", f"[{{'eCommerceAction': {views[0]}, {product}"]
    raw = spark.createDataFrame([(text, "{}", "1", 1, 1) for text in texts],
                                "hits string, totals string, fullVisitorId string, visitId int, visitStartTime int")
    found = content.product_detail_views_by_sku(raw)
    n = 2 * len(views)
    assert Counter(map(tuple, found.collect())) == Counter([("a", "A", n, n), (None, None, n, n)])
    decoded = content.product_detail_views_by_sku(content.decoded_sessions(raw))
    assert Counter(map(tuple, decoded.collect())) == Counter(map(tuple, found.collect()))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE(hits" in plan.partition("BatchEvalPython")[2]


def test_session_page_paths(spark, folder, decoded):
    expected = Counter()
    for row, hits in decoded:
        paths = tuple(_text(_get(h, "page", "pagePath")) for h in _pages(hits or []))
        if paths:
            expected[row["fullVisitorId"], row["visitId"], row["visitStartTime"], paths, len(paths)] += 1
    got = Counter((*r[:3], tuple(r.path), r.page_count) for r in jobs.session_page_paths(spark, folder).collect())
    assert got == expected


def test_normalized_hits_have_the_literal_value(spark, folder, decoded):
    got = Counter((r.fullVisitorId, r.visitId, r.hits_json) for r in jobs.normalize_hits(spark, folder).collect())
    expected = Counter()
    for row, hits in decoded:
        # NULL for anything that is not a valid literal; valid lists re-encode to the same value.
        key = (row["fullVisitorId"], row["visitId"])
        expected[key + (None if hits is None else json.dumps(hits, ensure_ascii=False),)] += 1
    as_values = Counter((k[0], k[1], None if k[2] is None else json.dumps(json.loads(k[2]), ensure_ascii=False))
                        for k in got.elements())
    assert as_values == expected


def test_custom_dimensions(spark, folder):
    expected = Counter()
    for row in _sessions(folder):
        try:
            dims = ast.literal_eval(row["customDimensions"]) if row["customDimensions"] else None
        except Exception:
            dims = None
        for i, d in enumerate(dims or [], start=1):
            expected[(row["fullVisitorId"], row["visitId"], i, d.get("index"), d.get("value"))] += 1
    got = Counter((r.fullVisitorId, r.visitId, r.position, r["index"], r.value)
                  for r in jobs.decode_custom_dimensions(spark, folder).collect())
    assert got == expected


def test_content_reports_from_one_decoding_pass(spark, folder):
    from webkpi.plans.content import CONTENT_REPORTS, run_content_reports
    from webkpi.sources.store import VersionedFolder
    from webkpi.sources.workspace import new_run_dir

    out = new_run_dir(spark, "test_content_reports")
    manifest = {r.report: r.row_count for r in run_content_reports(spark, jobs.raw_sessions(spark, folder), out).collect()}
    assert list(manifest) == list(CONTENT_REPORTS)
    out = VersionedFolder(spark, out).path()
    for name in CONTENT_REPORTS:
        saved = Counter(repr(tuple(r)) for r in spark.read.parquet(f"{out}/{name}").collect())
        single = Counter(repr(tuple(r)) for r in getattr(jobs, name)(spark, folder).collect())
        assert saved == single, name
        assert manifest[name] == sum(single.values())
    assert {r.report for r in jobs.content_reports(spark, folder).collect()} == set(CONTENT_REPORTS)
