"""Mix sources to target weights using balanced sampling with the cube method (Deville and Tillé, 2004).

If a source's target is r times its size, each document gets floor(r) copies, plus one more with probability
r - floor(r). The flight phase runs a random walk on these inclusion probabilities in the null space of two constraints,
the source's word count and document count, until all but two are 0 or 1. It runs on small blocks and regroups the
undecided documents into new blocks, so no task has to load an entire source. The landing phase rounds the last two.
"""

import itertools
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from buyerlens.llm.tables import null_safe_join, unused_column_name, with_lookup
from buyerlens.support.bounded import prepare_lookup_table
from buyerlens.support.ranking import numbered, add_running_total
from buyerlens.support.scratch import Materializer, materialize, scratch_workspace

BLOCK_DOCUMENTS = 256
_PROBABILITY_TOLERANCE = 1e-9


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace (space, and tab through carriage return). Null counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    sources = docs.select(col(source).alias("source"), lit(0).alias("all")).distinct()
    ranked_df = numbered(sources, "all", [asc_nulls_last("source")], "place")
    weight = lit([float(weight) for weight in weights])[
        (col("place") - 1) % len(weights)
    ]
    return ranked_df.select("source", weight.alias("weight"))


def _allocate_word_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources reach their caps in order of cap-to-weight ratio. Capping too few or too many underestimates the words per
    unit weight available to the rest, so the correct fill level is the maximum over all prefixes of that order.
    """
    sources = sources.withColumn("cap", col("source_size") * float(max_repeats))
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = share * (total_size or 0)
    prefix_df = sources.filter("weight > 0").withColumns(
        {"all": lit(0), "room": expr("cap / weight")}
    )
    prefix_df = add_running_total(
        prefix_df, "all", ["room", "source"], col("cap"), "caps"
    )
    prefix_df = add_running_total(
        prefix_df, "all", [desc("room"), desc("source")], col("weight"), "weights_left"
    )
    candidate_level = (budget - (col("caps") - col("cap"))) / col("weights_left")
    fill_level = (
        prefix_df.agg(F.max(candidate_level)).first()[0] if total_weight else 0.0
    )
    return sources.withColumn("target", least("cap", fill_level * col("weight"))).drop(
        "cap", "weight"
    )


def _null_space_direction(
    word_counts: Sequence[int], row_counts: Sequence[int]
) -> Sequence[int]:
    """Return an update direction for three probabilities that preserves the expected word and row counts."""
    cross = [
        word_counts[j] * row_counts[k] - word_counts[k] * row_counts[j]
        for j, k in ((1, 2), (2, 0), (0, 1))
    ]
    return cross if any(cross) else (row_counts[1], -row_counts[0], 0)


def run_flight_phase(
    probs: Sequence[float],
    word_counts: Sequence[int],
    row_counts: Sequence[int],
    draws: Sequence[float],
) -> list[float]:
    """Run the fast flight phase (Chauvet and Tillé, 2006).

    Each step moves at least one of three inclusion probabilities to 0 or 1 while preserving their expected values.
    """
    probs, undecided = list(probs), []
    for unit, draw in enumerate(draws):
        undecided.append(unit)
        if len(undecided) < 3:
            continue
        direction = _null_space_direction(
            [word_counts[i] for i in undecided], [row_counts[i] for i in undecided]
        )
        active = [(i, slope) for i, slope in zip(undecided, direction) if slope]
        max_forward = min(((slope > 0) - probs[i]) / slope for i, slope in active)
        max_backward = min((probs[i] - (slope < 0)) / slope for i, slope in active)
        step = (
            max_forward
            if draw * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for i, slope in active:
            probs[i] += step * slope
            if min(probs[i], 1 - probs[i]) < _PROBABILITY_TOLERANCE:
                probs[i] = float(round(probs[i]))
                undecided.remove(i)
    return probs


def run_landing_phase(
    probs: Sequence[float], word_counts: Sequence[int], row_counts: Sequence[int]
) -> list[float]:
    """Round the few undecided probabilities to minimize the error in word count, then in row count."""
    undecided = [i for i, prob in enumerate(probs) if 0 < prob < 1]

    def compute_imbalance(rounding: Sequence[float]) -> list[float]:
        return [
            abs(
                sum(
                    (value - probs[i]) * counts[i]
                    for i, value in zip(undecided, rounding)
                )
            )
            for counts in (word_counts, row_counts)
        ]

    rounded = dict(
        zip(
            undecided,
            min(
                itertools.product((0.0, 1.0), repeat=len(undecided)),
                key=compute_imbalance,
            ),
        )
    )
    return [rounded.get(i, prob) for i, prob in enumerate(probs)]


def _sample_block(block: pa.Table) -> pa.Table:
    # Process long documents first so that those left for the landing phase tend to be short.
    block = block.sort_by([("size", "descending"), ("draw", "ascending")])
    row_counts = block["rows"].to_pylist()
    word_counts = [
        size * count for size, count in zip(block["size"].to_pylist(), row_counts)
    ]
    probs = run_flight_phase(
        block["chance"].to_pylist(),
        word_counts,
        row_counts,
        (block["draw"].to_numpy() / 2.0**64 + 0.5).tolist(),
    )
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, word_counts, row_counts)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(np.array(probs))
    )


def _balanced_sample(
    units_df: DataFrame, max_blocks: int, seed: int, store: Materializer
) -> DataFrame:
    """Select the units that get an extra copy.

    Block assignments and random draws are derived from hashes, so the result is independent of partitioning.
    """
    selected_dfs = []
    reduction_factor = BLOCK_DOCUMENTS // 2
    for level in itertools.count():
        draw = xxhash64("unit", lit(seed), lit(level))
        pending_df = units_df.filter("chance > 0 AND chance < 1").withColumn(
            "draw", draw
        )
        pending_df = pending_df.withColumn(
            "block", pmod(xxhash64("draw"), col("blocks"))
        )
        sampled_df = store(
            pending_df.groupBy("source", "block").applyInArrow(
                _sample_block, pending_df.schema.toNullable()
            )
        )
        selected_dfs.append(sampled_df.filter("chance = 1").select("unit"))
        if max_blocks <= 1:
            return reduce(DataFrame.union, selected_dfs)
        units_df = sampled_df.withColumn(
            "blocks", ceil(col("blocks") / reduction_factor)
        )
        max_blocks = math.ceil(max_blocks / reduction_factor)


def _sampling_unit_key(key: str, text: str, source: str) -> Column:
    return struct(
        col(key).alias("key"), xxhash64(text, isnull(text), source).alias("content")
    )


def _plan_unit_copies(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: int,
    seed: int,
    key: str,
    text: str,
    source: str,
) -> DataFrame:
    """Return one row per distinct document, with its input row count (``rows``) and the ``copies`` to emit per row."""
    sizes_df = docs.select(
        _sampling_unit_key(key, text, source).alias("unit"),
        col(source).alias("source"),
        word_count(text).alias("size"),
    )
    weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    with scratch_workspace(docs.sparkSession, "mix") as store:
        units_df = store(
            sizes_df.groupBy("unit", "source", "size").agg(F.count("*").alias("rows"))
        )
        sources = units_df.groupBy("source").agg(
            F.sum(expr("size * rows")).alias("source_size"),
            ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"),
        )
        sources = null_safe_join(sources, weights, ["source"], "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
        targets_df = prepare_lookup_table(
            _allocate_word_targets(store(sources), share, max_repeats)
        )

        rate = coalesce(try_divide("target", "source_size"), lit(0.0))
        units_df = null_safe_join(units_df, targets_df, ["source"]).withColumns(
            {"copies": floor(rate), "chance": rate % 1}
        )
        max_blocks = targets_df.agg(F.max("blocks")).first()[0] or 1
        selected_df = _balanced_sample(
            units_df.drop("source_size", "target", "copies"), max_blocks, seed, store
        )
        plan_df = units_df.join(selected_df.withColumn("extra", lit(1)), "unit", "left")
        plan_df = plan_df.withColumn(
            "copies", expr("copies + coalesce(extra, 0)")
        ).drop("blocks", "chance", "extra")
        return materialize(plan_df, "mix")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute each document's copy count for a mix of ``share`` times the corpus word count, without shuffling text.

    ``weights`` has the columns ``source`` and ``weight``. Sources without a positive weight are not sampled, and no
    source contributes more than ``max_repeats`` times its size. Returns one row per input row with the key, ``size`` in
    words, ``source_size``, the source's ``target``, the sampled word count ``taken``, ``copies`` and ``source``.

    Each source's sampled word count is within half a document of its target, and its sampled document count differs
    from the expected count by less than two. Null sources and keys are treated as ordinary values. Null and empty texts
    have size 0, and a source containing only such texts is not sampled. Rows with the same key, text and source are
    sampled together as one larger document.
    """
    units_df = _plan_unit_copies(
        docs, weights, share, max_repeats, seed, key, text, source
    )
    exploded_df = units_df.withColumn("row", explode(sequence(lit(1), "rows")))
    taken = expr("size * copies AS taken")
    return exploded_df.select(
        col("unit.key").alias(key),
        "size",
        "source_size",
        "target",
        taken,
        "copies",
        "source",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return the mixed corpus, with each row of ``docs`` repeated the number of times given by ``plan_mix``."""
    units_df = _plan_unit_copies(
        docs, weights, share, max_repeats, seed, key, text, source
    ).select("unit", "copies")
    copy_col = unused_column_name(docs, "copy")
    joined_df = with_lookup(
        docs,
        _sampling_unit_key(key, text, source),
        units_df,
        lambda match: {copy_col: match["copies"].cast("int")},
    )
    return joined_df.withColumn(
        copy_col, explode(array_repeat(lit(0), col(copy_col)))
    ).drop(copy_col)
