"""The command-line runner lists jobs and runs one over a folder of tables."""

from __future__ import annotations

import os

import pytest

from edgelytics import __main__ as cli


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_runs_a_job_into_a_folder(spark, sf001, tmp_root):
    out = os.path.join(tmp_root, "out")
    assert cli.main(["tier_requests", sf001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["window_start", "window_end", "tier", "requests"]
    assert written.count() > 0
