"""CSV ingestion and report round trips."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from webkpi import jobs
from webkpi.plans.scorecard import REPORTS
from webkpi.sources.workspace import new_run_dir


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_scorecard_saves_every_report(spark, sf01):
    manifest = {r.report: (r.perspective, r.row_count) for r in jobs.scorecard_reports(spark, sf01).collect()}
    assert list(manifest) == list(REPORTS)
    for name, (perspective, _) in REPORTS.items():
        assert manifest[name] == (perspective, getattr(jobs, name)(spark, sf01).count())


def test_command_line_runs_a_job(spark, sf01):
    from webkpi.__main__ import main

    out = new_run_dir(spark, "test_cli") + "/visits"
    main(["job", "visits_by_year", "--input", sf01, "--output", out])
    assert _bag(spark.read.parquet(out)) == _bag(jobs.visits_by_year(spark, sf01))


@pytest.mark.parametrize("form", [[], ["--csv"]])
def test_command_line_leaves_an_existing_folder_alone(spark, sf01, tmp_path, form):
    from webkpi.__main__ import main

    (tmp_path / "notes.txt").write_text("not the job's own")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["job", "visits_by_year", "--input", sf01, "--output", str(tmp_path), *form])
    assert [p.name for p in tmp_path.iterdir()] == ["notes.txt"]
