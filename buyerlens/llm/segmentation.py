"""Sample distinct SentencePiece segmentations and decode piece ids back to text.

Texts are not normalised, so every segmentation decodes to exactly the original text. Out-of-vocabulary characters and
the whitespace marker U+2581 itself are encoded with byte fallback.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    xxhash64,
)

from buyerlens.llm.arrays import (
    binary_array,
    strings_to_buffers,
    list_array,
    splitmix64,
    lengths_to_offsets,
    apply_text_kernel,
    offsets_to_segment_ids,
    struct_array,
)
from buyerlens.llm.lattice import Draw, Lattice, PieceTrie, gumbel_top_k, log_inclusion
from buyerlens.llm.pieces import Vocabulary
from buyerlens.llm.tables import with_struct_fields

_SEGMENTATION_SCHEMA = "segmentations array<struct<ids: array<int>, log_prob: double, log_inclusion: double>>, round_trip boolean"


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words that keep their leading spaces. Return the words and per-text offsets."""
    data, offsets = strings_to_buffers(texts)
    is_space = data == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[offsets] = True
    bounds = np.flatnonzero(is_word_start)
    return binary_array(data, bounds).dictionary_encode(), np.searchsorted(
        bounds, offsets
    )


def _sample_paths_by_text(
    lattice: Lattice,
    words: np.ndarray,
    offsets: np.ndarray,
    seeds: np.ndarray,
    counts: np.ndarray,
) -> list[list[Draw]]:
    """Sample ``counts[i]`` independent lattice paths for each text ``i``, vectorised across texts."""
    text_ids = offsets_to_segment_ids(offsets)
    word_seeds = splitmix64(
        seeds[text_ids] + (np.arange(len(words)) - offsets[text_ids]).view(np.uint64)
    )
    draws = [[] for _ in counts]
    for sample_idx in range(counts.max()):
        active_words = np.flatnonzero(counts[text_ids] > sample_idx)
        draw = lattice.draw(
            words[active_words], word_seeds[active_words] + np.uint64(sample_idx)
        )
        bounds = np.searchsorted(active_words, offsets)
        for text_id in np.flatnonzero(counts > sample_idx):
            draws[text_id].append(
                Draw(
                    draw.edges, draw.offsets[bounds[text_id] : bounds[text_id + 1] + 1]
                )
            )
    return draws


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    num_samples: int | Column = 3,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``segmentations``: distinct segmentations of each full text, sampled without replacement.

    Each sample has its piece ``ids``, its ``log_prob`` over all segmentations, and ``log_inclusion``. Weighting samples
    by exp(log_prob - log_inclusion) gives unbiased estimates of means over all segmentations. A smaller ``alpha``
    flattens the distribution. ``round_trip`` is true if every sample decoded back to the text. No shuffle is required.

    Results depend only on a row's key, its text and the parameters, so duplicate rows get identical results. A null key
    is treated like any other key. A text with fewer than ``num_samples`` segmentations gets all of them, and a null or
    empty text gets one segmentation with no ids. A ``num_samples`` that is null or below 1 is treated as 1.
    """
    trie = PieceTrie(vocabulary)

    def encode(texts: pa.Array, seeds: pa.Array, counts: pa.Array) -> pa.Array:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        ).cast(pa.large_binary())
        tokens, offsets = _split_words(prefixed)
        words, seeds = tokens.indices.to_numpy(), seeds.to_numpy().view(np.uint64)
        lattice = Lattice(tokens.dictionary, vocabulary, trie, alpha)
        top_k_results = [
            gumbel_top_k(
                lattice,
                words[offsets[row] : offsets[row + 1]],
                draws,
                np.random.default_rng(seeds[row]),
            )
            for row, draws in enumerate(
                _sample_paths_by_text(lattice, words, offsets, seeds, counts.to_numpy())
            )
        ]
        paths_by_text, log_probs, thresholds = zip(*top_k_results)
        paths = [path for text_paths in paths_by_text for path in text_paths]
        log_probs = np.concatenate(log_probs)
        text_offsets = lengths_to_offsets(
            [len(text_paths) for text_paths in paths_by_text]
        )
        ids = lattice.piece[np.concatenate(paths)]
        path_offsets = lengths_to_offsets([len(path) for path in paths])

        rows = offsets_to_segment_ids(text_offsets)
        is_lossless = pc.equal(
            vocabulary.joined(ids, path_offsets), prefixed.take(rows)
        ).to_numpy(zero_copy_only=False)
        log_inclusions = log_inclusion(log_probs, np.array(thresholds)[rows])
        samples = struct_array(
            ids=list_array(ids, path_offsets),
            log_prob=log_probs,
            log_inclusion=log_inclusions,
        )
        return struct_array(
            segmentations=list_array(samples, text_offsets),
            round_trip=np.logical_and.reduceat(is_lossless, text_offsets[:-1]),
        )

    row_seed = xxhash64(key, lit(seed))
    sample_count = greatest(lit(num_samples), lit(1))
    return with_struct_fields(
        docs,
        apply_text_kernel(encode, _SEGMENTATION_SCHEMA, text, row_seed, sample_count),
    )


def segment_repeats_distinctly(
    docs: DataFrame,
    vocabulary: Vocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample one segmentation per row, giving each repeat of a document a different one.

    Returns the key, a 1-based ``repeat``, ``ids``, ``log_prob``, ``log_inclusion`` and ``round_trip``. Segmentations
    recur only if a text has fewer segmentations than repeats, or over 64 repeats, which are sampled in batches of 64.
    """
    repeat_counts = docs.groupBy(col(key).alias("key"), col(text).alias("text")).agg(
        count("*").alias("repeats")
    )
    batches = repeat_counts.withColumn(
        "before", explode(sequence(lit(0), col("repeats") - 1, lit(64)))
    ).withColumns(
        {
            "lot": struct("key", "before"),
            "repeats": least(col("repeats") - col("before"), lit(64)),
        }
    )
    encoded = sample_segmentations(
        batches, vocabulary, col("repeats"), alpha, seed, key="lot"
    )
    # Use an outer explode: for an inner one, Spark would add a filter that evaluates the encoder a second time.
    exploded = encoded.select(
        "key",
        "before",
        "repeats",
        "round_trip",
        size("segmentations").alias("found"),
        "segmentations",
    ).select("*", posexplode_outer("segmentations").alias("place", "sample"))
    repeat_numbers = sequence(
        expr("before + place + 1"), expr("before + repeats"), col("found").cast("long")
    )
    return exploded.select(
        col("key").alias(key),
        explode(repeat_numbers).alias("repeat"),
        "sample.*",
        "round_trip",
    )


def decode_piece_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces, null elements and out-of-vocabulary ids are skipped. Invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            flat_ids = batch.flatten().fill_null(-1).to_numpy()
            valid_indices = np.flatnonzero(
                (flat_ids >= 0) & (flat_ids < len(vocabulary.surfaces))
            )
            offsets = np.searchsorted(
                valid_indices,
                lengths_to_offsets(batch.value_lengths().fill_null(0).to_numpy()),
            )
            raw_texts = vocabulary.joined(flat_ids[valid_indices], offsets).to_pylist()
            texts = [
                data.removeprefix(b" ").decode(errors="replace") for data in raw_texts
            ]
            yield pa.array(
                texts, pa.string(), mask=batch.is_null().to_numpy(zero_copy_only=False)
            )

    return arrow_udf(decode, "string")(ids)
