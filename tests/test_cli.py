"""The command-line runner."""

import os

from claim_signals.__main__ import job_names, main


def test_every_job_is_runnable_by_name():
    names = job_names()
    assert {"review_priorities", "screen_all", "run_screening", "flatten_registry"} <= set(names)
    assert "Inputs" not in names


def test_runner_writes_the_result(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "summary")
    main(["summary", os.path.join(data_root, "sf0.001"), "--out", out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out).collect()
    assert len(back) == 1 and back[0]["total_providers"] is not None
