"""Stand-in user profiles drawn uniformly from fixed value lists.

Each attribute of each id is an independent uniform draw, made repeatable and
partition-independent by hashing ``(seed, attribute name, id)``: the value is
the list entry at ``pmod(xxhash64(...), len(list))``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Value lists of the stand-in profile attributes, in output column order.
PROFILE_VALUES = {
    "gender": [1, 2],
    "user_level": [1, 2, 3, 4, 5, 6],
    "certificate": [1, 2, 3, 4],
    "nation": [1, 2],
    "education": [1.0, 2.0, 3.0, 5.0, 9.0, 10.0],
    "population": [1, 2, 3, 4, 5],
    "job_level": [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13],
    "relationship_type": [1, 2, 3, 4],
    "marriage": [0, 1, 2, 3],
    "inline_customer": ["0", "1"],
}


def uniform_pick(seed: int, name: str, key: Column, values: list) -> Column:
    """A uniform, seeded choice from ``values`` for each row, keyed by ``key``."""
    h = F.xxhash64(F.lit(seed), F.lit(name), key)
    idx = F.pmod(h, F.lit(len(values))).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def synthetic_profiles(ids: DataFrame, seed: int, values: dict[str, list] = PROFILE_VALUES) -> DataFrame:
    """``(c_id, <attribute>...)``: one stand-in profile per distinct id."""
    distinct = ids.select(F.col("id").alias("c_id")).distinct()
    return distinct.select("c_id", *[uniform_pick(seed, name, F.col("c_id"), vals).alias(name)
                                     for name, vals in values.items()])
