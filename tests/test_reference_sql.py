"""Every job with a reference query returns what the query states, on the test tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from webkpi import jobs
from webkpi.plans import reference_sql, reference_sql_names

# Reports whose row order is part of their definition.
ORDERED = {"revenue_by_channel", "revenue_by_device", "revenue_by_channel_full",
           "revenue_by_device_category", "refreshed_revenue_by_channel", "top_campaigns"}


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    from tests.conftest import data_root
    folder = f"{data_root()}/{scale}"
    job = getattr(jobs, name, None)
    if job is None:
        pytest.skip(f"{name} is computed by a streaming job")
    assert_matches(job(spark, folder), reference_sql(name), folder, ordered=name in ORDERED)


ANSI_SENSITIVE = ["session_kpi_leaves", "revenue_by_channel", "conversion_rate_by_channel", "avg_visit_time_by_year",
                  "bounce_rate_by_year", "retention_by_year", "raw_session_validation", "weekly_active_visitors",
                  "rfm_segments"]


@pytest.mark.parametrize("name", [n for n in ANSI_SENSITIVE if reference_sql(n)])
def test_results_do_not_depend_on_ansi_mode(spark, name):
    from tests.conftest import data_root
    folder = f"{data_root()}/sf0.01"
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_matches(getattr(jobs, name)(spark, folder), reference_sql(name), folder, ordered=name in ORDERED)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
