"""Small jobs on a few rows with results worked out by hand, exceptions included."""

from __future__ import annotations

from decimal import Decimal

import pytest

from engagekit import schemas
from engagekit.operators import activity as act
from engagekit.operators import campaigns as camp
from engagekit.operators import cohorts as coh
from helpers import activity, d, tags


@pytest.fixture(scope="module")
def plan(spark):
    rows = [(1, 7, 1, "a", Decimal("50")), (1, 7, 2, camp.CONTROL_GROUP, Decimal("50")), (2, 8, 1, "a", Decimal("100"))]
    return spark.createDataFrame(rows, schemas.CAMPAIGN_PLAN)


@pytest.fixture(scope="module")
def groups(spark):
    """User 0 is a placeholder; user 11 is stored twice."""
    rows = [(1, "a", [12, 11]), (1, "a", [11, 0]), (1, camp.CONTROL_GROUP, [13])]
    return spark.createDataFrame(rows, schemas.CAMPAIGN_GROUPS)


@pytest.fixture(scope="module")
def audience(spark):
    return tags(spark, [(11, 7, "x"), (11, 7, "y"), (12, 7, None), (13, 7, "x"), (14, 7, "x"), (15, 9, "x")])


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_audience_counts_users_once_and_shows_empty_tags(plan, audience):
    assert _set(camp.audience_sizes(plan, audience)) == [(7, 4), (8, 0)]


def test_unassigned_leaves_out_every_group(plan, audience, groups):
    assert _set(camp.unassigned_audience(plan, audience, groups)) == [(1, 14)]


def test_treated_are_members_outside_control(groups):
    assert _set(camp.treated_users(groups)) == [(1, 11), (1, 12)]


def test_packed_groups_are_sorted_without_placeholders(plan, groups):
    packed = {(r.operation_id, r.group_name): (r.group_user, r.members) for r in camp.pack_groups(plan, groups).collect()}
    assert packed == {(1, "a"): ([11, 12], 2), (1, camp.CONTROL_GROUP): ([13], 1), (2, "a"): ([], 0)}


def test_active_days_are_inclusive_and_distinct(spark):
    log = activity(spark, [(1, "2021-07-31", "A"), (1, "2021-08-01", "A"), (2, "2021-08-01", "A"), (1, "2021-08-04", None),
                           (1, "2021-08-05", "A")])
    assert _set(act.active_days(act.user_days(log), "2021-08-01", "2021-08-04")) == [(d("2021-08-01"),), (d("2021-08-04"),)]


def test_activated_registrations_at_any_date(spark):
    tag = coh.REGISTRATION_TAG
    registered = tags(spark, [(1, tag, "2021-08-01"), (1, tag, "2021-08-01"), (2, tag, "2021-08-31"), (3, tag, "2021-09-01"),
                              (4, tag, ""), (5, tag + 1, "2021-08-05")])
    log = activity(spark, [(1, "2020-01-01", "A"), (1, "2020-01-02", "A"), (3, "2021-09-02", "A"), (5, "2021-09-02", "A")])
    assert _set(coh.activated_registrations(registered, log, "2021-08-01", "2021-08-31")) == [(2, 1)]


def test_activation_by_cohort_shows_inactive_cohorts(spark):
    members = spark.createDataFrame([(d("2021-08-01"), 1), (d("2021-08-01"), 2), (d("2021-09-01"), 3)], "cohort date, id long")
    log = activity(spark, [(1, "2021-08-02", "A"), (1, "2021-08-03", "A"), (9, "2021-08-03", "A")])
    assert _set(coh.activation_by_cohort(members, log)) == [(d("2021-08-01"), 2, 1, 0.5), (d("2021-09-01"), 1, 0, 0.0)]
