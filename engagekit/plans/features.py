"""Feature jobs: event, order, profile, label and balance families and the base table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from engagekit.operators import features as feat
from engagekit.session import new_run_dir
from engagekit.sources.sinks import save_table
from engagekit.sources.tables import Tables

TRAIN_START = "2021-07-01"
TRAIN_END = "2021-12-31"
PROFILE_CUTOFF = "2021-12-31"
TREATED_OPERATION = 910006


def module_shares(spark: SparkSession, data_dir: str, start: str = TRAIN_START,
                  end: str = TRAIN_END) -> DataFrame:
    """``(id, module, module_events, all_times, share)`` over the training window."""
    t = Tables(spark, data_dir)
    return feat.module_shares(t.activity, t.event_modules, start, end)


def weekday_shares(spark: SparkSession, data_dir: str, start: str = TRAIN_START,
                   end: str = TRAIN_END) -> DataFrame:
    """``(id, monday ... sunday)`` over the training window."""
    return feat.weekday_shares(Tables(spark, data_dir).activity, start, end)


def event_shares(spark: SparkSession, data_dir: str, start: str = TRAIN_START,
                 end: str = TRAIN_END) -> DataFrame:
    """Share of each user's window events carrying each listed event code."""
    return feat.event_shares(Tables(spark, data_dir).activity, start, end)


def last_activity_gap(spark: SparkSession, data_dir: str, start: str = TRAIN_START,
                      end: str = TRAIN_END) -> DataFrame:
    """``(id, last_two_event_datediff)`` over the training window."""
    return feat.last_activity_gap(Tables(spark, data_dir).activity, start, end)


def order_category_totals(spark: SparkSession, data_dir: str, operation_id: int = TREATED_OPERATION,
                          start: str = TRAIN_START, end: str = TRAIN_END) -> DataFrame:
    """Order counts and amounts per category for the operation's treated users."""
    t = Tables(spark, data_dir)
    treated = feat.treated_in(t.campaign_groups, operation_id)
    return feat.order_category_totals(t.trade_orders, treated, start, end)


def unmapped_event_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event codes of the log that the module map does not know."""
    t = Tables(spark, data_dir)
    return feat.unmapped_event_codes(t.activity, t.event_modules)


def encode_profile(spark: SparkSession, data_dir: str, cutoff: str = PROFILE_CUTOFF) -> DataFrame:
    """Model-ready profile codes and tenure in months at ``cutoff``."""
    return feat.encode_profile(Tables(spark, data_dir).user_profiles, cutoff)


def label_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, label)`` of target users with a profile."""
    t = Tables(spark, data_dir)
    return feat.label_users(t.target_users, t.positive_users, t.user_profiles)


def balance_snapshot(spark: SparkSession, data_dir: str, cutoff: str = "2022-03-20") -> DataFrame:
    """The table's single latest balance snapshot on or before ``cutoff``."""
    return feat.balance_snapshot(Tables(spark, data_dir).balances, cutoff)


def balance_asof_per_user(spark: SparkSession, data_dir: str, cutoff: str = "2022-06-30") -> DataFrame:
    """Each user's own latest balance row on or before ``cutoff``."""
    return feat.balance_asof_per_user(Tables(spark, data_dir).balances, cutoff)


def user_base_table_build(spark: SparkSession, data_dir: str, cutoff: str = PROFILE_CUTOFF,
                          store: str | None = None) -> DataFrame:
    """Build the per-user base table, save it as Parquet (replacing the earlier copy), return the saved copy."""
    store = store or new_run_dir(spark, "user_base_table")
    t = Tables(spark, data_dir)
    base = feat.user_base_table(t.user_profiles, t.target_users, t.positive_users, t.balances, cutoff)
    return save_table(base, f"{store}/user_base_table")


def listed_modules(spark: SparkSession, data_dir: str) -> list[str]:
    """Module names of the (fixed, small) module map that are features."""
    rows = Tables(spark, data_dir).event_modules.select("module").distinct().collect()
    return sorted(r.module for r in rows if r.module not in feat.UNLISTED_MODULES)


def feature_families(spark: SparkSession, data_dir: str, start: str, end: str,
                     operation_id: int = TREATED_OPERATION) -> list[DataFrame]:
    """One table per feature family over the window, each with a row per ``id``."""
    t = Tables(spark, data_dir)
    modules = feat.wide_shares(feat.module_shares(t.activity, t.event_modules, start, end),
                               listed_modules(spark, data_dir))
    treated = feat.treated_in(t.campaign_groups, operation_id)
    return [
        modules,
        feat.weekday_shares(t.activity, start, end),
        feat.event_shares(t.activity, start, end),
        feat.last_activity_gap(t.activity, start, end),
        feat.order_category_totals(t.trade_orders, treated, start, end),
    ]


def scoring_table(spark: SparkSession, data_dir: str, cutoff: str, start: str,
                  operation_id: int = TREATED_OPERATION) -> DataFrame:
    """The features of ``training_table_build`` for every user with a balance at ``cutoff``, without labels.

    Activity and orders count from ``start`` to ``cutoff``.
    """
    t = Tables(spark, data_dir)
    snapshot = feat.balance_snapshot(t.balances, cutoff).drop("bal_date")
    base = feat.encode_profile(t.user_profiles, cutoff).join(snapshot, "id")
    return feat.training_table(base, feature_families(spark, data_dir, start, cutoff, operation_id))


def training_table_build(spark: SparkSession, data_dir: str, cutoff: str = PROFILE_CUTOFF,
                         start: str = TRAIN_START, end: str = TRAIN_END,
                         operation_id: int = TREATED_OPERATION, store: str | None = None) -> DataFrame:
    """The model's training table: the saved base table joined to every feature family.

    Families: module shares (one column per listed module), weekday shares,
    event-code shares, the last-activity gap and order category totals of the
    operation's treated users. Users missing from a family get 0. The table
    is saved under ``store`` and the saved copy is returned.
    """
    store = store or new_run_dir(spark, "training_table")
    t = Tables(spark, data_dir)
    base = user_base_table_build(spark, data_dir, cutoff, store)
    table = feat.training_table(base, feature_families(spark, data_dir, start, end, operation_id))
    return save_table(table, f"{store}/training_table")


# DuckDB statements of the same results over the tables as views.

_WINDOW_EVENTS = """
ev AS (SELECT DISTINCT id, app_date, event_code, event_ts, load_ts FROM activity
       WHERE app_date BETWEEN DATE '2021-07-01' AND DATE '2021-12-31' AND event_code IS NOT NULL)"""

MODULE_SHARES_SQL = f"""WITH {_WINDOW_EVENTS},
mapped AS (SELECT ev.id, m.module FROM ev JOIN event_modules m ON m.event_code = ev.event_code),
per AS (SELECT id, module, count(*) AS module_events FROM mapped GROUP BY ALL),
tot AS (SELECT id, sum(module_events) AS all_times FROM per GROUP BY id)
SELECT per.id, per.module, per.module_events::BIGINT AS module_events, tot.all_times::BIGINT AS all_times,
       per.module_events / tot.all_times AS share
FROM per JOIN tot USING (id) WHERE per.module NOT IN ('Legacy Menu', 'Open API')"""

WEEKDAY_SHARES_SQL = f"""WITH {_WINDOW_EVENTS}
SELECT id,
  count(*) FILTER (WHERE isodow(app_date) = 1) / count(*) AS monday,
  count(*) FILTER (WHERE isodow(app_date) = 2) / count(*) AS tuesday,
  count(*) FILTER (WHERE isodow(app_date) = 3) / count(*) AS wednesday,
  count(*) FILTER (WHERE isodow(app_date) = 4) / count(*) AS thursday,
  count(*) FILTER (WHERE isodow(app_date) = 5) / count(*) AS friday,
  count(*) FILTER (WHERE isodow(app_date) = 6) / count(*) AS saturday,
  count(*) FILTER (WHERE isodow(app_date) = 7) / count(*) AS sunday
FROM ev GROUP BY id"""

LAST_ACTIVITY_GAP_SQL = """
WITH d AS (SELECT DISTINCT id, app_date FROM activity WHERE app_date BETWEEN DATE '2021-07-01' AND DATE '2021-12-31'),
r AS (SELECT id, app_date, row_number() OVER (PARTITION BY id ORDER BY app_date DESC) AS k FROM d)
SELECT id, coalesce(datediff('day', max(app_date) FILTER (WHERE k = 2), max(app_date) FILTER (WHERE k = 1)), 90)::INT
  AS last_two_event_datediff
FROM r WHERE k <= 2 GROUP BY id"""

ORDER_CATEGORY_TOTALS_SQL = """
WITH treated AS (SELECT DISTINCT m AS id FROM (SELECT unnest(group_user) AS m FROM campaign_groups
                 WHERE operation_id = 910006 AND group_name <> '对照组') WHERE m <> 0),
o AS (SELECT DISTINCT order_id, id, trc_type, total_amount FROM trade_orders
      WHERE create_date BETWEEN DATE '2021-07-01' AND DATE '2021-12-31' AND id IN (SELECT id FROM treated))
SELECT id,
  count(*) FILTER (WHERE trc_type IN ('0104', '0105', '0111'))::BIGINT AS lc_order_times,
  coalesce(sum(total_amount) FILTER (WHERE trc_type IN ('0104', '0105', '0111')), 0)::DECIMAL(28, 2) AS lc_order_amount,
  count(*) FILTER (WHERE trc_type IN ('0106', '0107', '0108', '0109', '0110'))::BIGINT AS jj_order_times,
  coalesce(sum(total_amount) FILTER (WHERE trc_type IN ('0106', '0107', '0108', '0109', '0110')), 0)::DECIMAL(28, 2)
    AS jj_order_amount,
  count(*) FILTER (WHERE trc_type IN ('1', '0', '-'))::BIGINT AS gjs_order_times,
  coalesce(sum(total_amount) FILTER (WHERE trc_type IN ('1', '0', '-')), 0)::DECIMAL(28, 2) AS gjs_order_amount
FROM o GROUP BY id"""

UNMAPPED_EVENT_CODES_SQL = """
SELECT event_code, count(*)::BIGINT AS events, count(DISTINCT id)::BIGINT AS users,
       min(app_date) AS first_date, max(app_date) AS last_date
FROM activity WHERE event_code IS NOT NULL AND event_code NOT IN (SELECT event_code FROM event_modules)
GROUP BY event_code"""

ENCODE_PROFILE_SQL = """
WITH l AS (SELECT sub_branch, row_number() OVER (ORDER BY sub_branch) AS code
           FROM (SELECT DISTINCT sub_branch FROM user_profiles WHERE sub_branch LIKE '%(汇总)'))
SELECT p.id, p.user_id, p.gender, p.user_level, p.population,
  CASE WHEN p.nation = 1 THEN 1 ELSE 2 END AS nation,
  CASE WHEN p.education IN (40, 9, 16, 24, 34) THEN 1
       WHEN p.education IN (30, 43, 5, 18) THEN 2
       WHEN p.education IN (25, 6, 20, 37, 28, 35, 19, 27, 46, 47, 36, 21, 3, 10) THEN 3
       WHEN p.education IN (23, 15, 32, 29, 2, 11, 1, 14, 38, 13, 45, 12) THEN 4
       WHEN p.education IN (42, 7, 17, 33, 39) THEN 5
       WHEN p.education IN (51, 44, 26, 50, 41) THEN 6 ELSE 7 END AS education,
  datediff('day', p.account_opening_date, DATE '2021-12-31') / 30.0 AS account_opening_date,
  CASE WHEN p.country = 156 THEN 0 ELSE 1 END AS country,
  CASE WHEN p.job_level BETWEEN 1 AND 12 THEN p.job_level ELSE 13 END AS job_level,
  p.age_range AS age, p.relationship_type, p.marriage,
  TRY_CAST(trim(p.inline_customer) AS INTEGER) AS inline_customer,
  coalesce(l.code, 0)::INT AS sub_branch
FROM user_profiles p LEFT JOIN l ON l.sub_branch = p.sub_branch"""

LABEL_USERS_SQL = """
SELECT DISTINCT t.id, CASE WHEN t.id IN (SELECT id FROM positive_users) THEN 1 ELSE 0 END AS label
FROM target_users t WHERE t.id IN (SELECT id FROM user_profiles)"""

_AMOUNTS = "fa_bal, aum, ifib_bal, bond_bal, fund_bal, oth_inv_bal, load_bal"

BALANCE_SNAPSHOT_SQL = f"""
SELECT DISTINCT id, bal_date, {_AMOUNTS} FROM balances
WHERE bal_date = (SELECT max(bal_date) FROM balances WHERE bal_date <= DATE '2022-03-20')"""

BALANCE_ASOF_PER_USER_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM balances WHERE bal_date <= DATE '2022-06-30'),
l AS (SELECT id, max(bal_date) AS bal_date FROM b GROUP BY id)
SELECT id, bal_date, {_AMOUNTS} FROM b JOIN l USING (id, bal_date)"""

USER_BASE_TABLE_BUILD_SQL = f"""
WITH e AS ({ENCODE_PROFILE_SQL}),
l AS ({LABEL_USERS_SQL}),
b AS (SELECT DISTINCT id, {_AMOUNTS} FROM balances
      WHERE bal_date = (SELECT max(bal_date) FROM balances WHERE bal_date <= DATE '2021-12-31'))
SELECT e.id, e.user_id, coalesce(e.gender, 0) AS gender, coalesce(e.user_level, 0) AS user_level,
       coalesce(e.population, 0) AS population, e.nation, e.education,
       coalesce(e.account_opening_date, 0) AS account_opening_date, e.country, e.job_level,
       coalesce(e.age, 0) AS age, coalesce(e.relationship_type, 0) AS relationship_type,
       coalesce(e.marriage, 0) AS marriage, coalesce(e.inline_customer, 0) AS inline_customer, e.sub_branch,
       l.label, coalesce(b.fa_bal, 0) AS fa_bal, coalesce(b.aum, 0) AS aum, coalesce(b.ifib_bal, 0) AS ifib_bal,
       coalesce(b.bond_bal, 0) AS bond_bal, coalesce(b.fund_bal, 0) AS fund_bal,
       coalesce(b.oth_inv_bal, 0) AS oth_inv_bal, coalesce(b.load_bal, 0) AS load_bal
FROM e JOIN l USING (id) JOIN b USING (id)"""
