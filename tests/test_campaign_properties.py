"""Random plans: draws match a brute-force allocation of quotas, and groups stay disjoint."""

from __future__ import annotations

import math
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from engagekit import schemas
from engagekit.operators import campaigns as camp


def expected_sizes(n, percents, existing):
    """Brute force: each group wants ceil(n * p / 100) minus its members, in order, until nobody is left."""
    left = n - sum(len(e) for e in existing)
    out = []
    for p, e in zip(percents, existing):
        want = max(0, math.ceil(Decimal(n) * Decimal(str(p)) / 100) - len(e))
        take = min(want, left)
        out.append(take)
        left -= take
    return out


plans = st.lists(st.sampled_from([0, 5, 12.5, 20, 33, 34, 50, 60, 100]), min_size=1, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(min_value=0, max_value=60), percents=plans, placed=st.integers(min_value=0, max_value=5),
       seed=st.integers(min_value=0, max_value=10**6))
def test_draw_matches_brute_force(spark, n, percents, placed, seed):
    ids = list(range(1000, 1000 + n))
    placed = min(placed, n)
    existing = [ids[:placed]] + [[] for _ in percents[1:]]
    plan = spark.createDataFrame(
        [(1, 7, i + 1, f"g{i}", Decimal(str(p))) for i, p in enumerate(percents)], schemas.CAMPAIGN_PLAN)
    tags = spark.createDataFrame([(i, 7, "1") for i in ids], schemas.USER_TAGS)
    groups = spark.createDataFrame([(1, "g0", existing[0])] if placed else [], schemas.CAMPAIGN_GROUPS)
    draw = camp.assign_groups(plan, tags, groups, seed, materialize=False).collect()
    got = [sum(1 for r in draw if r.group_name == f"g{i}") for i in range(len(percents))]
    assert got == expected_sizes(n, percents, existing)
    drawn = [r.id for r in draw]
    assert len(drawn) == len(set(drawn))
    assert not set(drawn) & set(existing[0])
