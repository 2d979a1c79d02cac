"""Declared schemas of the input tables.

Inputs are read with these schemas, never inferred, so a type change upstream
fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ACTIVITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("app_date", T.DateType()),
    T.StructField("event_code", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("load_ts", T.TimestampType()),
])

USER_TAGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("tag_id", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

USER_PROFILES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("user_level", T.IntegerType()),
    T.StructField("population", T.IntegerType()),
    T.StructField("nation", T.IntegerType()),
    T.StructField("education", T.DoubleType()),
    T.StructField("account_opening_date", T.DateType()),
    T.StructField("country", T.IntegerType()),
    T.StructField("job_level", T.IntegerType()),
    T.StructField("age_range", T.IntegerType()),
    T.StructField("relationship_type", T.IntegerType()),
    T.StructField("marriage", T.IntegerType()),
    T.StructField("inline_customer", T.StringType()),
    T.StructField("sub_branch", T.StringType()),
])

BALANCES = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("bal_date", T.DateType())]
    + [T.StructField(c, MONEY) for c in
       ("fa_bal", "aum", "ifib_bal", "bond_bal", "fund_bal", "oth_inv_bal", "load_bal")]
)
BALANCE_AMOUNTS = [f.name for f in BALANCES.fields[2:]]

TRADE_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("trc_type", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("create_date", T.DateType()),
])

USER_IDS = T.StructType([T.StructField("id", T.LongType())])

CAMPAIGN_PLAN = T.StructType([
    T.StructField("operation_id", T.LongType()),
    T.StructField("tag_id", T.IntegerType()),
    T.StructField("group_seq", T.IntegerType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("percent", T.DecimalType(5, 2)),
])

CAMPAIGN_GROUPS = T.StructType([
    T.StructField("operation_id", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("group_user", T.ArrayType(T.LongType())),
])

EVENT_MODULES = T.StructType([
    T.StructField("event_code", T.StringType()),
    T.StructField("module", T.StringType()),
])

TABLES = {
    "activity": ACTIVITY,
    "user_tags": USER_TAGS,
    "user_profiles": USER_PROFILES,
    "balances": BALANCES,
    "trade_orders": TRADE_ORDERS,
    "target_users": USER_IDS,
    "positive_users": USER_IDS,
    "campaign_plan": CAMPAIGN_PLAN,
    "campaign_groups": CAMPAIGN_GROUPS,
    "event_modules": EVENT_MODULES,
}
