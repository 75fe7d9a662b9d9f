"""Scorecard reports on eight hand-checkable sessions, and the rate arithmetic on known report rows.

The eight sessions are made up for the test: visitors '007' and '7' differ,
rows 3 and 4 are the same session in two batches, one purchase overflows 32
bits, one date and one visitor are NULL, and campaigns include quoted text,
'(direct)' and '2'.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from webkpi.functions.measures import rounded_ratio, text_as_double, whole_int
from webkpi.operators.sessions import session_facts
from webkpi.plans import kpis
from webkpi.schemas import RAW_COLUMNS

EDGE_SESSIONS = [
    # visitor, date, channel, browser, campaign, revenue, transactions, bounces, time_on_site
    ("007", 20161231, "Direct", "Chrome", "(not set)", "10000000", "1", None, "100"),
    ("007", 20170101, "Direct", "Chrome", 'Sale "A", EU', "2147483647", "2", None, "50"),
    ("7", 20170101, "Social", "Safari", None, None, None, "1", None),
    ("7", 20170101, "Social", "Safari", None, None, None, "1", None),
    ("8", 20170601, "Referral", "Firefox", "(direct)", "2147483648", "1", None, "30"),
    ("9", 20180101, "Direct", None, "2", "5000000", "1", None, "7"),
    ("9", None, "Social", "Safari", "(not set)", None, None, "1", None),
    (None, 20190101, "Social", "Safari", "(not set)", None, None, None, None),
]


def _raw_row(i, visitor, date, channel, browser, campaign, revenue, transactions, bounces, time_on_site):
    def obj(**kv):
        return json.dumps({k: v for k, v in kv.items() if v is not None})
    return {
        "batch": 1 if i != 3 else 2, "channelGrouping": channel, "customDimensions": "[]", "date": date,
        "device": obj(browser=browser, deviceCategory="desktop"), "fullVisitorId": visitor,
        "geoNetwork": obj(country="Spain"), "hits": "[]", "socialEngagementType": "Not Socially Engaged",
        "totals": obj(transactionRevenue=revenue, transactions=transactions, bounces=bounces,
                      timeOnSite=time_on_site),
        "trafficSource": obj(campaign=campaign), "visitId": 1000 + (i if i != 3 else 2),
        "visitNumber": 1, "visitStartTime": 1000 + i,
    }


@pytest.fixture(scope="module")
def facts(spark):
    rows = [_raw_row(i, *s) for i, s in enumerate(EDGE_SESSIONS)]
    schema = ("batch int, channelGrouping string, customDimensions string, date int, device string, "
              "fullVisitorId string, geoNetwork string, hits string, socialEngagementType string, totals string, "
              "trafficSource string, visitId int, visitNumber int, visitStartTime int")
    raw = spark.createDataFrame([tuple(r[c] for c in ["batch", *RAW_COLUMNS]) for r in rows], schema)
    return session_facts(raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_reports(facts):
    assert rows(kpis.revenue_by_channel(facts)) == [("Direct", 2162483647), ("Referral", None)]
    assert rows(kpis.revenue_by_device(facts)) == [("Chrome", 2157483647), (None, 5000000), ("Firefox", None)]
    assert sorted(rows(kpis.revenue_by_visitor(facts))) == [("007", 2157483647), ("8", None), ("9", 5000000)]
    full = dict(rows(kpis.revenue_by_channel(facts, revenue_type="bigint")))
    assert full == {"Direct": 2162483647, "Referral": 2147483648}


def test_rates_and_counts(facts):
    assert sorted(rows(kpis.conversion_rate_by_channel(facts))) == [
        ("Direct", 3, 4, 133.33), ("Referral", 1, 1, 100.0), ("Social", 4, None, None)]
    by_year = {r[0]: r[1:] for r in rows(kpis.visits_by_year(facts))}
    assert by_year == {2016: (1,), 2017: (4,), 2018: (1,), 2019: (1,), None: (1,)}
    visit_time = {r[0]: r[1:] for r in rows(kpis.avg_visit_time_by_year(facts))}
    assert visit_time == {2016: (1, 100, 10000.0), 2017: (4, 80, 2000.0), 2018: (1, 7, 700.0),
                          2019: (1, None, None), None: (1, None, None)}
    bounce = {r[0]: r[1:] for r in rows(kpis.bounce_rate_by_year(facts))}
    assert bounce == {2016: (1, None, None), 2017: (4, 2.0, 50.0), 2018: (1, None, None),
                      2019: (1, None, None), None: (1, 1.0, 100.0)}


def test_campaigns_keep_odd_names(facts):
    assert sorted(rows(kpis.visits_by_campaign(facts))) == [("(direct)", 1), ("2", 1), ('Sale "A", EU', 1)]


def test_retention_counts_repeats_and_same_day_sessions(facts):
    got = {r[0]: r[1:] for r in rows(kpis.retention_by_year(facts))}
    assert got == {2016: (1, 0, 0.0), 2017: (3, 2, 0.67), 2018: (1, 1, 1.0), 2019: (0, 0, None),
                   None: (1, 0, 0.0)}


# Known scorecard report rows: (numerator, denominator, factor, reported rate).
KNOWN_ROWS = [
    (272, 58359, 100, 0.47), (27, 43748, 100, 0.06), (212, 391852, 100, 0.05), (5915, 349210, 100, 1.69),
    (11030, 270812, 100, 4.07), (909, 58461, 100, 1.55), (7457, 937341, 100, 0.8), (1, 143, 100, 0.7),
    (53404841, 436393, 100, 12237.79), (118763171, 928860, 100, 12785.91), (98402854, 744673, 100, 13214.24),
    (96888, 561359, 1, 0.17), (40744, 354810, 1, 0.11), (108667, 716705, 1, 0.15),
    (217020.0, 436393, 100, 49.73), (485008.0, 928860, 100, 52.22), (352228.0, 744673, 100, 47.3),
]


def test_rounded_ratio_reproduces_known_rates(spark):
    df = spark.createDataFrame([(float(n), d, float(f)) for n, d, f, _ in KNOWN_ROWS], "n double, d long, f double")
    got = [r[0] for r in df.select(
        F.when(F.col("f") == 100, rounded_ratio("n", "d", 100)).otherwise(rounded_ratio("n", "d"))).collect()]
    assert got == [rate for *_, rate in KNOWN_ROWS]


def test_rounded_ratio_rounds_half_up_from_the_shortest_decimal(spark):
    df = spark.createDataFrame([(23, 40), (1, 0), (None, 5), (1, 8)], "n long, d long")
    assert [r[0] for r in df.select(rounded_ratio("n", "d")).collect()] == [0.58, None, None, 0.13]


def test_text_that_is_no_plain_number(spark):
    texts = ["5", "5\n", " 5", "1e3", "12.0", "NaN", "Infinity", "1d", "0x1", "-7", "", None, "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(whole_int("t"), whole_int("t", "bigint"), text_as_double("t"))
    assert [tuple(r) for r in df.collect()] == [
        (5, 5, 5), (None, None, 5), (None, None, 5), (None, None, 1000), (None, None, 12), *[(None, None, None)] * 4,
        (-7, -7, -7), (None, None, None), (None, None, None), (None, 99999999999, 99999999999)]
