"""Generalised suffix array and longest-common-prefix (LCP) intervals, built with DataFrame operations only.

A suffix is identified by ``(doc, line)``, and ``remaining`` is its length in symbols. Both steps take a number of
passes logarithmic in the length of the longest repeat. Equal prefixes are aggregated before being sorted or compared,
so even a prefix shared by a third of all suffixes does not skew them into a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, struct, when

from buyerlens.llm.tables import with_ordered_id, null_safe_join
from buyerlens.support.scratch import Materializer


def sort_suffixes(suffixes: DataFrame, store: Materializer) -> tuple[DataFrame, int]:
    """Rank the suffixes ``(doc, line, remaining, symbol)`` by prefix doubling. Return them and the number of levels.

    ``ranks[j]`` is the rank of a suffix's first 2^j symbols, and ordering by ``ranks`` gives the suffix array. A suffix
    is excluded from later passes once it is unique or exhausted (Dementiev et al., 2008), so its array may be shorter.
    """
    columns = ("doc", "line", "remaining")
    active = suffixes.select(
        *columns, array("symbol").alias("ranks"), (col("remaining") > 1).alias("open")
    )
    finished = []
    while not active.filter("open").isEmpty():
        second_half = (
            f"lead(ranks, {2 ** len(finished)}) OVER (PARTITION BY doc ORDER BY line)"
        )
        paired = active.selectExpr(
            "*",
            f"if(open, concat(slice(ranks, -1, 1), {second_half}), NULL) AS halves",
            "max(open) OVER (PARTITION BY doc) AS needed",
        )
        prefixes = paired.groupBy("halves").agg(expr("count(*) > 1 AS tied")).dropna()
        ranked = store(
            null_safe_join(
                paired,
                with_ordered_id(prefixes, ["halves"], "rank"),
                ["halves"],
                "left",
            ).selectExpr(
                *columns,
                "if(open, concat(ranks, array(rank)), ranks) AS ranks",
                "open AND tied AND remaining > shiftleft(1L, size(ranks)) AS open",
                "needed",
            )
        )
        finished.append(ranked.filter("NOT needed").drop("needed"))
        active = ranked.filter("needed").drop("needed")
    return (
        store(reduce(DataFrame.union, finished, active).drop("open")),
        len(finished) + 1,
    )


def lcp_intervals(ranked: DataFrame, num_levels: int, store: Materializer) -> DataFrame:
    """For each suffix that shares a prefix with an earlier one, find the innermost LCP interval containing both.

    An LCP interval is a maximal range of the suffix array whose suffixes share their first ``depth`` symbols. It is
    identified by its depth and its ``earliest`` suffix. ``depth`` is therefore the length of the longest previously
    seen run that starts at the suffix, and ``earliest`` is that run's first occurrence.

    Intervals are refined from the highest rank level to the lowest (Apostolico et al., 1988). Members of an interval
    whose next 2^j symbols have the same rank form a child interval, represented in its parent by its earliest suffix.
    A suffix enters the root interval at the highest level for which it has a full-length prefix.
    """
    suffix_id = struct("doc", "line")
    ranked = ranked.withColumn(
        "level", expr("least(size(ranks), length(bin(remaining))) - 1")
    )
    root_members = ranked.drop("ranks").withColumns(
        {"depth": lit(0), "earliest": when(lit(False), suffix_id)}
    )
    rank_lookup = ranked.selectExpr("doc", "line AS at", "ranks")

    span = "shiftleft(1, level)"
    parent_interval = "struct(depth, earliest)"
    child_interval = f"struct(depth + {span} AS depth, first AS earliest)"
    intervals_sql = f"""CASE WHEN first IS NULL THEN array({parent_interval})
                      WHEN first = struct(doc, line) THEN array({parent_interval}, {child_interval})
                      ELSE array({child_interval}) END"""
    group_keys = ["earliest", "depth", "rank"]
    members = root_members.limit(0)
    for level in reversed(range(num_levels)):
        members = (
            members.unionByName(root_members.filter(f"level = {level}"))
            .withColumn(
                "at", expr(f"if(depth + {span} <= remaining, line + depth, NULL)")
            )
            .join(rank_lookup.filter(f"size(ranks) > {level}"), ["doc", "at"], "left")
            .withColumn("rank", expr("ranks[level]"))
        )
        children = (
            members.dropna(subset="rank")
            .groupBy(*group_keys)
            .agg(F.min(suffix_id).alias("first"), count("*").alias("n"))
        )
        joined = null_safe_join(members, children.filter("n > 1"), group_keys, "left")
        members = store(
            joined.selectExpr(
                "doc",
                "line",
                "remaining",
                "level - 1 AS level",
                f"inline({intervals_sql})",
            )
        )
    return members.filter(col("earliest") != suffix_id).drop("remaining", "level")
