"""Campaign audiences, exact-size random groups and their reports.

A campaign (``operation_id``) targets the users carrying one tag and splits
them into groups filled in ``group_seq`` order. Each group asks for
``ceil(N * percent / 100)`` users, N being the whole audience, computed in
exact decimals; groups fill from the users not yet placed, so late groups can
come out short and percentages under 100 leave users out.

Random draws are seeded and independent of partitioning: each user gets the
64-bit hash of ``(seed, operation_id, id)``, and users are ranked by it. The
rank is computed without a global sort into one task: users fall into 4096
hash-prefix buckets, bucket sizes give each bucket's offset, and users are
ranked only within their bucket. Each group then takes a contiguous rank
range, found by an equi-join on ``operation_id`` to the (tiny) group table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from engagekit.functions.dates import day_spine
from engagekit.session import shared_dir

CONTROL_GROUP = "对照组"  # name of the control group in campaign plans
NO_USER = 0  # placeholder member written for groups that received nobody
BUCKET_BITS = 12


def plan_tags(plan: DataFrame) -> DataFrame:
    """``(operation_id, tag_id)``: the audience tag of each campaign."""
    return plan.select("operation_id", "tag_id").distinct()


def tag_audiences(tags: DataFrame, tag_ids: DataFrame) -> DataFrame:
    """``(tag_id, id)``: distinct users carrying each wanted tag, whatever the tag value."""
    return tags.join(tag_ids.select("tag_id").distinct(), "tag_id", "left_semi").select("tag_id", "id").distinct()


def audience_sizes(plan: DataFrame, tags: DataFrame) -> DataFrame:
    """``(tag_id, audience_size)`` for every tag the plan uses; 0 when nobody has it."""
    wanted = plan.select("tag_id").distinct()
    sizes = tag_audiences(tags, wanted).groupBy("tag_id").agg(F.count(F.lit(1)).alias("audience_size"))
    return (wanted.join(sizes, "tag_id", "left").fillna(0, ["audience_size"])
            .select(F.col("tag_id").cast("int"), F.col("audience_size").cast("long")))


def operation_audiences(plan: DataFrame, tags: DataFrame) -> DataFrame:
    """``(operation_id, id)``: each campaign's audience (campaigns sharing a tag each get it)."""
    op_tags = plan_tags(plan)
    return tag_audiences(tags, op_tags).join(op_tags, "tag_id").select("operation_id", "id")


def group_members(groups: DataFrame) -> DataFrame:
    """``(operation_id, group_name, id)``: distinct real members of stored group rows."""
    return (groups.select("operation_id", "group_name", F.explode("group_user").alias("id"))
            .where(F.col("id") != NO_USER).distinct())


def assigned_users(groups: DataFrame) -> DataFrame:
    """``(operation_id, id)``: everyone already placed in any group of a campaign."""
    return groups.select("operation_id", F.explode("group_user").alias("id")).distinct()


def unassigned_audience(plan: DataFrame, tags: DataFrame, groups: DataFrame) -> DataFrame:
    """``(operation_id, id)``: audience members not yet in any group of their campaign."""
    return operation_audiences(plan, tags).join(assigned_users(groups), ["operation_id", "id"], "left_anti")


def group_quotas(plan: DataFrame, tags: DataFrame) -> DataFrame:
    """Head counts per planned group.

    ``quota = ceil(N * percent / 100)`` in exact decimals (7% of 100 is 7), and
    ``fresh_size = min(quota, max(0, N - quotas of earlier groups))``, what a
    run with nobody yet assigned can fill.
    """
    sizes = audience_sizes(plan, tags)
    op_sizes = plan_tags(plan).join(sizes, "tag_id", "left").select("operation_id", "audience_size")
    return quota_table(plan, op_sizes)


def quota_table(plan: DataFrame, op_sizes: DataFrame) -> DataFrame:
    """Quotas and fresh sizes of the plan's groups from ``(operation_id, audience_size)``."""
    earlier = (Window.partitionBy("operation_id").orderBy("group_seq")
               .rowsBetween(Window.unboundedPreceding, -1))
    q = (plan.join(op_sizes, "operation_id", "left").fillna(0, ["audience_size"])
         .withColumn("quota", _quota(F.col("audience_size"), F.col("percent"))))
    before = F.coalesce(F.sum("quota").over(earlier), F.lit(0))
    return q.select(
        "operation_id", "group_seq", "group_name", F.col("audience_size").cast("long").alias("audience_size"),
        "quota",
        F.least(F.col("quota"), F.greatest(F.lit(0), F.col("audience_size") - before)).cast("long").alias("fresh_size"))


def _quota(n: F.Column, percent: F.Column) -> F.Column:
    exact = n.cast("decimal(20,0)") * percent.cast("decimal(5,2)") / F.lit(100).cast("decimal(3,0)")
    return F.ceil(exact).cast("long")


def with_seeded_hash(users: DataFrame, seed: int, key: str = "operation_id") -> DataFrame:
    """Add the seeded 64-bit order ``_h`` and its 12-bit prefix bucket ``_bucket``."""
    h = F.xxhash64(F.lit(seed), F.col(key), F.col("id"))
    return users.withColumn("_h", h).withColumn("_bucket", F.shiftright("_h", 64 - BUCKET_BITS))


def bucket_counts(hashed: DataFrame, key: str = "operation_id") -> DataFrame:
    """``(key, _bucket, _n)``: users per hash bucket."""
    return hashed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))


def rank_by_hash(hashed: DataFrame, counts: DataFrame, key: str = "operation_id") -> DataFrame:
    """Add ``rank`` (1, 2, ...) within ``key`` in hash order, from bucket offsets and in-bucket ranks.

    The offsets are joined on key and bucket, so a key holding most of the
    users is spread over its 4096 buckets.
    """
    before = (Window.partitionBy(key).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, "_bucket").orderBy("_h", "id")
    return (hashed.join(offsets, [key, "_bucket"])
            .withColumn("rank", F.col("_offset") + F.row_number().over(within))
            .drop("_h", "_bucket", "_offset"))


def seeded_rank(users: DataFrame, seed: int, key: str = "operation_id") -> DataFrame:
    """Add ``rank`` (1, 2, ...) within each ``key``, in a seeded random order.

    The order is that of ``xxhash64(seed, key, id)`` (ties broken by id), the
    same whatever the partitioning. Ranking runs per hash-prefix bucket, so no
    task holds more than about 1/4096 of a key's users.
    """
    hashed = with_seeded_hash(users, seed, key)
    return rank_by_hash(hashed, bucket_counts(hashed, key), key)


def draw_ranges(quotas: DataFrame, existing: DataFrame, remaining: DataFrame) -> DataFrame:
    """Per planned group, the rank range ``(lo, hi]`` of unassigned users it takes.

    A group wants its quota less the members it already has (not below 0);
    groups take their wants in ``group_seq`` order until the unassigned
    audience runs out.
    """
    upto = (Window.partitionBy("operation_id").orderBy("group_seq")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wants = (quotas.join(existing, ["operation_id", "group_name"], "left")
             .join(remaining, "operation_id", "left")
             .fillna(0, ["existing", "remaining"])
             .withColumn("want", F.greatest(F.lit(0), F.col("quota") - F.col("existing")))
             .withColumn("_cum", F.sum("want").over(upto)))
    return wants.select(
        "operation_id", "group_seq", "group_name", "audience_size", "quota", "existing", "want",
        F.least(F.col("_cum") - F.col("want"), F.col("remaining")).alias("lo"),
        F.least(F.col("_cum"), F.col("remaining")).alias("hi"))


def assign_groups(plan: DataFrame, tags: DataFrame, groups: DataFrame, seed: int,
                  materialize: bool = True) -> DataFrame:
    """``(operation_id, group_name, id)``: new members drawn for every planned group.

    Exact sizes, disjoint within a campaign, never re-drawing a user already
    placed, and the same rows for the same seed and inputs.

    The audience is read once: every audience member is flagged as placed or
    free and hashed, and with ``materialize`` that pool is checkpointed to the
    session's checkpoint folder, so audience sizes, bucket counts and ranks
    all read the stored copy instead of recomputing the audience.
    """
    placed = assigned_users(groups).withColumn("_placed", F.lit(True))
    pool = with_seeded_hash(operation_audiences(plan, tags).join(placed, ["operation_id", "id"], "left"), seed)
    if materialize:
        shared_dir(pool.sparkSession)
        pool = pool.checkpoint()
    op_sizes = pool.groupBy("operation_id").agg(F.count(F.lit(1)).alias("audience_size"))
    free = pool.where(F.col("_placed").isNull()).drop("_placed")
    counts = bucket_counts(free)
    remaining = counts.groupBy("operation_id").agg(F.sum("_n").alias("remaining"))
    existing = (group_members(groups).groupBy("operation_id", "group_name")
                .agg(F.count(F.lit(1)).alias("existing")))
    ranges = draw_ranges(quota_table(plan, op_sizes), existing, remaining).where(F.col("hi") > F.col("lo"))
    ranked = rank_by_hash(free, counts)
    # One range per planned group: a configuration-sized table, broadcast so a
    # campaign holding most of the audience is not joined in one task.
    joined = ranked.join(F.broadcast(ranges.select("operation_id", "group_name", "lo", "hi")), "operation_id")
    return (joined.where((F.col("rank") > F.col("lo")) & (F.col("rank") <= F.col("hi")))
            .select("operation_id", "group_name", "id"))


def pack_groups(plan: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per planned group with its sorted distinct members (export form).

    A group's whole member list ends up in one row, so this is for exporting
    bounded groups; ``chunk_groups`` writes groups of any size in pieces.
    """
    packed = (group_members(groups).groupBy("operation_id", "group_name")
              .agg(F.sort_array(F.collect_list("id")).alias("group_user")))
    empty = F.array().cast("array<bigint>")
    return (plan.select("operation_id", "group_name").distinct()
            .join(packed, ["operation_id", "group_name"], "left")
            .select("operation_id", "group_name",
                    F.coalesce("group_user", empty).alias("group_user"),
                    F.size(F.coalesce("group_user", empty)).cast("long").alias("members")))


def chunk_groups(members: DataFrame, chunk_size: int = 200) -> DataFrame:
    """``(operation_id, group_name, group_user)`` rows of at most ``chunk_size`` sorted members.

    Members are ranked by id within their group with the bucketed ranking, so
    no task ever holds a whole group.
    """
    ranked = seeded_rank(members.withColumn("_g", F.concat_ws("\u0001", F.col("operation_id").cast("string"),
                                                           "group_name")), 0, key="_g")
    return (ranked.withColumn("_chunk", F.floor((F.col("rank") - 1) / chunk_size))
            .groupBy("operation_id", "group_name", "_chunk")
            .agg(F.sort_array(F.collect_list("id")).alias("group_user"))
            .drop("_chunk"))


def treated_users(groups: DataFrame, control: str = CONTROL_GROUP) -> DataFrame:
    """``(operation_id, id)``: members of any group other than the control group."""
    return (group_members(groups).where(F.col("group_name") != control)
            .select("operation_id", "id").distinct())


def group_sizes(plan: DataFrame, groups: DataFrame) -> DataFrame:
    """``(operation_id, group_name, members)`` for every planned group (0 when empty)."""
    counts = (group_members(groups).groupBy("operation_id", "group_name")
              .agg(F.count(F.lit(1)).alias("members")))
    return (plan.select("operation_id", "group_name").distinct()
            .join(counts, ["operation_id", "group_name"], "left").fillna(0, ["members"]))


def campaign_detail(plan: DataFrame, groups: DataFrame, report_date,
                    goal: str = "首要目标", goal_name: str = "启动") -> DataFrame:
    """Opening report row of every planned group: real member count, zero completions.

    ``goal`` and ``goal_name`` default to the report's "primary goal" and
    "launch" labels.
    """
    sizes = group_sizes(plan, groups)
    return sizes.select(
        F.lit(report_date).cast("date").alias("date"),
        F.lit(goal).alias("goal"),
        F.lit(goal_name).alias("goal_name"),
        F.lit(0.0).alias("target_completion_rate"),
        F.col("members").cast("long").alias("p_customer_num"),
        F.col("members").cast("long").alias("p_plan_trigger_num"),
        F.lit(0).cast("long").alias("target_completion_num"),
        F.col("group_name").alias("group"),
        "operation_id")


def group_outcomes(plan: DataFrame, groups: DataFrame, activity: DataFrame, orders: DataFrame,
                   start, end) -> DataFrame:
    """Per planned group: members, members active in ``[start, end]``, members ordering, order amount.

    Activity and orders are reduced to one row per user before they meet the
    members, so a heavy user costs one row, not its event count.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    members = group_members(groups).join(plan.select("operation_id", "group_name").distinct(),
                                         ["operation_id", "group_name"])
    active = (activity.where(F.col("app_date").between(lo, hi)).select("id").distinct()
              .withColumn("_active", F.lit(1)))
    spend = (orders.where(F.col("create_date").between(lo, hi)).dropDuplicates(["order_id"])
             .groupBy("id").agg(F.sum("total_amount").alias("_amount"))
             .withColumn("_ordered", F.lit(1)))
    per_member = members.join(active, "id", "left").join(spend, "id", "left")
    stats = per_member.groupBy("operation_id", "group_name").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("_active").alias("active_members"),
        F.count("_ordered").alias("ordering_members"),
        F.sum("_amount").alias("order_amount"))
    zero = F.lit(0).cast("decimal(28,2)")
    return (plan.select("operation_id", "group_name").distinct()
            .join(stats, ["operation_id", "group_name"], "left")
            .select("operation_id", "group_name",
                    F.coalesce("members", F.lit(0)).cast("long").alias("members"),
                    F.coalesce("active_members", F.lit(0)).cast("long").alias("active_members"),
                    F.coalesce("ordering_members", F.lit(0)).cast("long").alias("ordering_members"),
                    F.coalesce(F.col("order_amount").cast("decimal(28,2)"), zero).alias("order_amount")))


def daily_report(plan: DataFrame, groups: DataFrame, activity: DataFrame, start, end,
                 goal: str = "首要目标", goal_name: str = "启动", control: str = CONTROL_GROUP) -> DataFrame:
    """The report rows of every planned group and day from ``start`` to ``end``.

    A member completes the goal on the first day in that range on which they open
    the app; completions are running counts of these first days, so each member
    meets their activity once, whatever the number of days. ``lift`` is the
    completion rate less that of the control group on the same day, with a 95%
    interval for the difference of two rates.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    keys = ["operation_id", "group_name"]
    opened = activity.where(F.col("app_date").between(lo, hi)).groupBy("id").agg(F.min("app_date").alias("date"))
    new = group_members(groups).join(opened, "id").groupBy(*keys, "date").agg(F.count(F.lit(1)).alias("_new"))
    spine = day_spine(group_sizes(plan, groups).withColumn("_lo", lo).withColumn("_hi", hi), "_lo", "_hi", "date", keep=(*keys, "members"))
    so_far = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = (spine.join(new, [*keys, "date"], "left")
              .withColumn("_done", F.coalesce(F.sum("_new").over(so_far), F.lit(0)))
              .withColumn("_rate", F.when(F.col("members") > 0, F.col("_done") / F.col("members")).otherwise(0.0)))
    is_control = F.col("group_name") == control
    whole_operation = Window.partitionBy("operation_id", "date")
    for value in ("members", "_rate"):
        series = series.withColumn(f"_control{value}", F.max(F.when(is_control, F.col(value))).over(whole_operation))
    p, n, q, m = (F.col(c) for c in ("_rate", "members", "_control_rate", "_controlmembers"))
    comparable = ~is_control & (n > 0) & (m > 0)
    margin = F.lit(1.96) * F.sqrt(p * (1 - p) / n + q * (1 - q) / m)
    return series.select(
        "date", F.lit(goal).alias("goal"), F.lit(goal_name).alias("goal_name"), p.alias("target_completion_rate"),
        n.cast("long").alias("p_customer_num"), n.cast("long").alias("p_plan_trigger_num"), F.col("_done").cast("long").alias("target_completion_num"),
        F.col("group_name").alias("group"), "operation_id",
        F.when(comparable, p - q).alias("lift"), F.when(comparable, p - q - margin).alias("lift_low"), F.when(comparable, p - q + margin).alias("lift_high"))


def group_balance(plan: DataFrame, groups: DataFrame, measures: DataFrame, control: str = CONTROL_GROUP) -> DataFrame:
    """How comparable the random groups of each campaign are before launch.

    ``measures`` has one row per ``id`` and a column for each measure; users without a
    row and nulls count as 0. Returns ``operation_id, group_name, members, shared``
    (members that are also in another group of the campaign) for every planned group
    and, for each measure, its mean and the standardised difference to the control
    group: the difference of means over the root of the average variance. Values
    beyond about 0.1 point to a draw that is off balance.
    """
    keys, names = ["operation_id", "group_name"], [c for c in measures.columns if c != "id"]
    in_groups = F.count(F.lit(1)).over(Window.partitionBy("operation_id", "id"))
    members = group_members(groups).withColumn("_groups", in_groups).join(measures, "id", "left")
    values = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in names}
    stats = members.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("members"), F.count_if(F.col("_groups") > 1).alias("shared"),
        *[F.avg(v).alias(f"{c}_mean") for c, v in values.items()], *[F.var_pop(v).alias(f"{c}_var") for c, v in values.items()])
    # The control group's figures beside those of every group of its campaign.
    is_control = F.col("group_name") == control
    campaign = Window.partitionBy("operation_id")
    against = {f"_{c}_{part}": F.max(F.when(is_control, F.col(f"{c}_{part}"))).over(campaign) for c in names for part in ("mean", "var")}
    compared = plan.select(*keys).distinct().join(stats.withColumns(against), keys, "left").fillna(0, ["members", "shared"])
    out = []
    for c in names:
        spread = F.sqrt((F.col(f"{c}_var") + F.col(f"_{c}_var")) / 2)
        difference = (F.col(f"{c}_mean") - F.col(f"_{c}_mean")) / spread
        out += [F.col(f"{c}_mean"), F.when(~is_control & (spread > 0), difference).alias(f"{c}_diff")]
    return compared.select(*keys, F.col("members").cast("long"), F.col("shared").cast("long"), *out)
