"""Allow and block rules on page addresses, matched by a sorted range join.

A host written label by label from the right turns "this host and all its
subdomains" into one interval of sort keys. Pages and rules are dealt into
ranges of that order; within a range a single sweep keeps a stack of the rule
hosts whose intervals are open, which are always nested in each other.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm import corpus

#: (host, path, verdict): news sites in English and Spanish.
DEFAULT_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Keys drawn per range to place the range borders.
KEYS_PER_RANGE = 40
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_OUT = "page_id long, host string, path string, rule string, verdict string"


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of ``url``; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def host_key(host: Column) -> Column:
    """Labels from the right, each ended by a character below any that hosts use."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "\x01"), F.lit("\x01"))


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    part, stack = None, []
    for frame in frames:
        out = []
        for row in frame.itertuples(index=False):
            if row.part != part:
                part, stack = row.part, []
            while stack and not row.key.startswith(stack[-1][0]):
                stack.pop()
            if row.verdict is not None:
                if not stack or stack[-1][0] != row.key:
                    stack.append((row.key, row.host, {}))
                paths = stack[-1][2]
                paths[row.path] = max(paths.get(row.path, ""), row.verdict)
                continue
            best = None
            for _, host, paths in stack:
                if row.host != host and not row.host.endswith("." + host):
                    continue
                for size in sorted({len(p) for p in paths}, reverse=True):
                    if size <= len(row.path) and (verdict := paths.get(row.path[:size])):
                        best = max(best or (0,), (len(host) + size, len(host), host + row.path[:size], verdict))
                        break
            out.append((row.page_id, row.host, row.path, *(best[2:] if best else (None, "allow"))))
        yield pd.DataFrame(out, columns=["page_id", "host", "path", "rule", "verdict"]).astype({"page_id": "Int64"})


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Verdict on every page of ``pages`` (``page_id, url``) under ``rules`` (``host, path, verdict``).

    A rule fits its host and all subdomains if the address's path starts with
    the rule's. The longest fitting rule decides (between equals, the one with
    the longer host; the same rule with both verdicts blocks). Pages that no
    rule fits, null addresses included, are allowed. Each row of ``pages``
    gives one row; an empty table gives none.
    """
    spark = pages.sparkSession
    host, path = address_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    drawn = pages.select("key").orderBy(F.xxhash64("page_id", "key")).limit(parts * KEYS_PER_RANGE).toPandas()["key"]
    borders = sorted(drawn)[KEYS_PER_RANGE::KEYS_PER_RANGE]

    @F.pandas_udf("array<int>")
    def parts_of(low: pd.Series, high: pd.Series) -> pd.Series:
        return pd.Series([[bisect_left(borders, a), bisect_right(borders, b)] for a, b in zip(low, high)])

    # A key frequent enough to be several borders is spread over the ranges between them.
    span = F.col("span")
    dealt = (pages.withColumn("span", parts_of("key", "key"))
             .withColumn("part", span[0] + F.pmod(F.xxhash64("page_id"), span[1] - span[0] + 1).cast("int"))
             .select("part", "key", "page_id", "host", "path", F.lit(None).cast("string").alias("verdict")))
    open_rules = (rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
                  .withColumn("key", host_key(F.col("host")))
                  .withColumn("span", parts_of("key", F.concat("key", F.lit("\U0010ffff"))))
                  .select(F.explode(F.sequence(span[0], span[1])).alias("part"), "key",
                          F.lit(None).cast("long").alias("page_id"), "host", "path", "verdict"))
    return (dealt.unionByName(open_rules).repartition(parts, "part")
            .sortWithinPartitions("part", "key", F.col("verdict").isNull())
            .mapInPandas(_sweep, _OUT))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all pages of ``data_dir`` by the default rules."""
    return judge_pages(corpus.read(spark, data_dir, "pages"),
                       spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string"))


#: The same verdicts in SQL, every page compared with every rule.
PAGE_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
rest AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS r FROM pages),
parts AS (
    SELECT page_id, lower(regexp_extract(r, '^[^/?#]*')) AS host, regexp_extract(r, '^[^/?#]*([^?#]*)', 1) AS path FROM rest),
fits AS (
    SELECT page_id, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
           arg_max(verdict, length(rule_host || rule_path)) AS verdict
    FROM parts JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
    GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM parts LEFT JOIN fits USING (page_id)
"""
