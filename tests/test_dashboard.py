"""The combined dashboard agrees with the separate panel jobs; channel retention partitions cohorts."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import sf_dir
from engagekit.plans import active_users, dashboard


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_branch_dashboard_only_counts_branch_users(spark, tmp_path):
    data = sf_dir("sf0.001")
    branch = spark.read.parquet(f"{data}/user_profiles.parquet").where(
        F.col("sub_branch").isNotNull()).first().sub_branch
    panels = dashboard.engagement_dashboard_refresh(spark, data, branch=branch, store=str(tmp_path / "b"))
    mau = panels.where(F.col("panel") == "mau")
    seg = active_users.mau_dashboard_refresh(spark, data, store=str(tmp_path / "m")).where(F.col("branch") == branch)
    assert _rows(mau.withColumnRenamed("actual", "mtd"), ["ds", "mtd", "target"]) == _rows(seg, ["ds", "mtd", "target"])
