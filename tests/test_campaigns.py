"""Campaign quotas and draws: exact sizes, disjoint groups, seeds, reruns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from engagekit import schemas
from engagekit.operators import campaigns as camp


def _plan(spark, op, tag, groups):
    rows = [(op, tag, i + 1, name, Decimal(str(pct))) for i, (name, pct) in enumerate(groups)]
    return spark.createDataFrame(rows, schemas.CAMPAIGN_PLAN)


def _tags(spark, tag, n, start=1000):
    return spark.createDataFrame([(start + i, tag, "1") for i in range(n)], schemas.USER_TAGS)


def _no_groups(spark):
    return spark.createDataFrame([], schemas.CAMPAIGN_GROUPS)


def _sizes(draw):
    return {r.group_name: r["count"] for r in draw.groupBy("group_name").count().collect()}


def test_rounding_up_leaves_last_group_short(spark):
    plan = _plan(spark, 1, 7, [("a", 33), ("b", 33), ("c", 34)])
    tags = _tags(spark, 7, 10)
    quotas = {r.group_name: (r.quota, r.fresh_size) for r in camp.group_quotas(plan, tags).collect()}
    assert quotas == {"a": (4, 4), "b": (4, 4), "c": (4, 2)}
    assert _sizes(camp.assign_groups(plan, tags, _no_groups(spark), seed=3)) == {"a": 4, "b": 4, "c": 2}


def test_exact_decimal_quotas_and_unassigned_rest(spark):
    plan = _plan(spark, 1, 7, [("a", 7), ("b", 0), ("c", 50)])
    tags = _tags(spark, 7, 100)
    draw = camp.assign_groups(plan, tags, _no_groups(spark), seed=3)
    assert _sizes(draw) == {"a": 7, "c": 50}
    assert draw.select("id").distinct().count() == 57


def test_draw_is_seeded_and_partition_independent(spark):
    plan = _plan(spark, 1, 7, [("a", 30), ("b", 30)])
    tags = _tags(spark, 7, 500)
    one = {tuple(r) for r in camp.assign_groups(plan, tags, _no_groups(spark), seed=11).collect()}
    two = {tuple(r) for r in camp.assign_groups(plan, tags.repartition(7), _no_groups(spark), seed=11).collect()}
    other = {tuple(r) for r in camp.assign_groups(plan, tags, _no_groups(spark), seed=12).collect()}
    assert one == two
    assert one != other


def test_existing_members_count_against_quota(spark):
    plan = _plan(spark, 1, 7, [("a", 50), ("b", 50)])
    tags = _tags(spark, 7, 10)
    groups = spark.createDataFrame([(1, "a", [1000, 1001, 1002])], schemas.CAMPAIGN_GROUPS)
    draw = camp.assign_groups(plan, tags, groups, seed=5)
    assert _sizes(draw) == {"a": 2, "b": 5}
    assert draw.where(F.col("id").isin(1000, 1001, 1002)).count() == 0


def test_ranking_covers_every_rank_once(spark):
    users = spark.range(5000).select(F.lit(1).alias("operation_id"), F.col("id"))
    ranks = sorted(r["rank"] for r in camp.seeded_rank(users, seed=9).collect())
    assert ranks == list(range(1, 5001))
