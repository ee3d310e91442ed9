"""Allow or block URLs by the longest matching rule, using a trie of reversed host labels and path segments."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    max_by,
    raise_error,
    regexp_count,
    regexp_extract,
    sequence,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from buyerlens.llm.arrays import struct_array, sanitize_text
from buyerlens.llm.tables import unused_column_name, with_lookup
from buyerlens.support.bounded import collect_if_small, create_local_dataframe

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Trie nodes map host labels or path segments to children. Neither can contain a slash, so these sentinel keys are safe:
# _PATHS links a host to its paths, and _RULES links a path to the rules that end in or before its next segment.
_PATHS, _RULES = "/", "//"


def _lower_ascii(text: Column) -> Column:
    return translate(text, _CAPITALS, _CAPITALS.lower())


def build_rule_table(
    spark: SparkSession, allow: tuple[str, ...] = (), block: tuple[str, ...] = ()
) -> DataFrame:
    """Rules such as ``example.org/es/``, as ``judge_urls`` takes them."""
    rows = [(rule, ALLOW) for rule in allow] + [(rule, BLOCK) for rule in block]
    return create_local_dataframe(spark, rows, "rule string, verdict string")


def _entries(rules: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate the rules, returning one verdict per host and path."""
    verdict = col("verdict")
    verdict_error = raise_error(
        concat(lit("A rule's verdict must be allow or block, not "), verdict)
    )
    host = _lower_ascii(substring_index("rule", "/", 1))
    path = regexp_extract("rule", "(?s)/.*", 0)
    return (
        rules.select("rule", "verdict")
        .dropna()
        .groupBy(host.alias("rule_host"), path.alias("rule_path"))
        .agg(
            F.max(
                when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(verdict_error)
            ).alias("verdict")
        )
    )


def _build_trie(entries: pa.Table) -> dict:
    trie: dict = {}
    for host, path, verdict in zip(*entries.to_pydict().values()):
        *segments, last_segment = path.split("/")
        node = trie
        for key in (*reversed(host.split(".")), _PATHS, *segments, _RULES):
            node = node.setdefault(key, {})
        node.setdefault(len(last_segment), {})[last_segment] = (host + path, verdict)
    return trie


def _longest_match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """Return the last rule and verdict matched during traversal, which has the longest host, then the longest path."""
    match = (None, None)
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (trie := trie.get(label)) is None:
            break
        node = trie.get(_PATHS)
        for segment in segments:
            if node is None:
                break
            for length, rules_by_prefix in sorted(node.get(_RULES, {}).items()):
                match = rules_by_prefix.get(segment[:length], match)
            node = node.get(segment)
    return match


def _with_trie_match(urls: DataFrame, entries: pa.Table, match_col: str) -> DataFrame:
    broadcast_trie = urls.sparkSession.sparkContext.broadcast(_build_trie(entries))

    def match_urls(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        root = broadcast_trie.value
        for hosts, paths in batches:
            matches = [
                _longest_match(root, *url_parts)
                for url_parts in zip(hosts.to_pylist(), paths.to_pylist())
            ]
            rules, verdicts = (
                pa.array([match[i] for match in matches], pa.string()) for i in (0, 1)
            )
            yield struct_array(rule=rules, verdict=verdicts)

    return urls.withColumn(
        match_col, arrow_udf(match_urls, "rule string, verdict string")("host", "path")
    )


def _with_joined_match(
    urls: DataFrame, entries: DataFrame, match_col: str
) -> DataFrame:
    """Find the same match as the trie using two equi-joins: to each host's rule path lengths, then to the rules."""
    label_counts = sequence(lit(1), regexp_count("host", lit(r"\.")) + 1)
    host_suffixes = transform(
        label_counts,
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    path_lengths = entries.select(
        "rule_host", F.length("rule_path").alias("length")
    ).distinct()
    match = struct(concat("rule_host", "rule_path").alias("rule"), "verdict")
    matches = (
        urls.select("host", "path")
        .distinct()
        .withColumn("rule_host", explode(host_suffixes))
        .join(path_lengths, "rule_host")
        .withColumn("rule_path", left(col("path"), col("length")))
        .join(entries, ["rule_host", "rule_path"])
        .groupBy(struct("host", "path").alias("address"))
        .agg(
            max_by(match, struct(F.length("rule_host"), F.length("rule_path"))).alias(
                "match"
            )
        )
    )
    return with_lookup(
        urls, struct("host", "path"), matches, lambda row: {match_col: row["match"]}
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` (null if none) and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path runs
    from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``rule`` (a host followed by a path prefix) and ``verdict``. A rule matches URLs on its
    host or any subdomain whose path starts with that prefix. Precedence is longest host, then longest path, then block
    over allow for duplicate rules. Rules containing a null are ignored, and unmatched URLs get ``default``.

    Small rule sets are broadcast as a trie to avoid shuffling pages. Larger ones use joins, with the same result.
    """
    host, path = (
        regexp_extract(sanitize_text(url), _URL_PATTERN, group) for group in (1, 2)
    )
    urls = pages.withColumns({"host": _lower_ascii(host), "path": path})
    entries = _entries(rules)
    match_col = unused_column_name(urls, "match")
    collected = collect_if_small(entries)
    matched = (
        _with_joined_match(urls, entries, match_col)
        if collected is None
        else _with_trie_match(urls, collected, match_col)
    )
    verdict = coalesce(col(match_col)["verdict"], lit(default))
    return matched.withColumns(
        {"rule": col(match_col)["rule"], "verdict": verdict}
    ).drop(match_col)
