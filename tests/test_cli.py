"""The command-line runner runs a job by path and saves its result."""

from __future__ import annotations

from conftest import sf_dir
from engagekit.__main__ import main


def test_runner_saves_job_result(spark, tmp_path):
    out = str(tmp_path / "tiles")
    main(["plans.active_users:mau_snapshot_as_of", sf_dir("sf0.001"), out, "--param", "as_of=2022-06-15"])
    saved = spark.read.parquet(out)
    assert saved.columns == ["branch", "is_total", "mtd", "target", "completion_pct", "dau"]
    assert saved.where("is_total").count() == 1
