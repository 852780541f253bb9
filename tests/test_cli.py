"""The command-line runner."""

from __future__ import annotations

import os

import pytest

from kassa.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names() and "build_ledger" in listed and "monthly_budget" in listed


def test_runs_a_job_and_writes_its_result(spark, sf_small, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "cli-output")
    assert main(["january_spend_split", sf_small, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["parent_category", "position", "total", "relative_amount"]
    assert written.count() > 0
    assert main(["distinct_groups", sf_small]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) > 0


def test_refuses_unknown_jobs():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
