"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer is a sequence of k consecutive code points. It is a closed syncmer, and is used as an anchor, if its first or
last s-mer has the smallest hash of all its s-mers. Selection depends only on the k-mer, so a passage has the same
anchors wherever it occurs, and every passage of 2k - s - 1 code points has at least one. A text that is shorter than k
or has no syncmer gets a single anchor, the hash of the whole text. Null texts are treated as empty.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, inline_outer, lag, struct

from buyerlens.llm.arrays import (
    strings_to_buffers,
    list_array,
    splitmix64,
    lengths_to_offsets,
    apply_text_kernel,
    segmented_unique,
    struct_array,
    sanitize_text,
)
from buyerlens.llm.tables import document_identity, null_safe_join, with_struct_fields
from buyerlens.support.scratch import materialize

# The kernels make many passes over each chunk, so they are fastest when it fits in the CPU cache.
_CHUNK_BYTES = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15


class _Anchors(NamedTuple):
    """Anchors for a batch of texts, ordered by position, with each text's offset into the arrays."""

    positions: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def digests(self) -> pa.Array:
        anchors = np.column_stack([self.positions, self.hashes])
        return pa.array(
            [
                xxhash.xxh3_128_hexdigest(doc_anchors)
                for doc_anchors in np.split(anchors, self.offsets[1:-1])
            ]
        )

    def sets(self) -> list[np.ndarray]:
        hashes, offsets = segmented_unique(self.hashes, self.offsets)
        return np.split(hashes, offsets[1:-1])


def _window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of every sliding window by recursively combining half-width windows."""
    if width == 1:
        return values
    half = width // 2
    half_hashes = _window_hashes(values, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(_HASH_BASE, half, 2**64))
        + half_hashes[half:]
    )
    return (
        combined
        if width % 2 == 0
        else combined[:-1] * np.uint64(_HASH_BASE) + values[width - 1 :]
    )


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths for syncmer selection. About 2 / (k - s + 1) of all k-mers are anchors."""

    k: int = 20
    s: int = 6

    def __post_init__(self):
        if not 0 < self.s < self.k:
            raise ValueError("The lengths must satisfy 0 < s < k")

    def inner_hashes(self, text: str) -> np.ndarray:
        """Return the hash of the s-mer at each position."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        return splitmix64(_window_hashes(code_points + 1, self.s))

    def anchors(self, texts: pa.Array) -> _Anchors:
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        # Pad so that a k-mer can start at every position. Those that run past the end of their text are dropped.
        smer_hashes = self.inner_hashes(
            strings_to_buffers(texts)[0].tobytes().decode() + " " * self.k
        )
        last_smer = self.k - self.s
        starts = np.flatnonzero(
            np.minimum(smer_hashes[:-last_smer], smer_hashes[last_smer:])
            == _window_minima(smer_hashes, last_smer + 1)
        )
        starts = starts[starts < text_offsets[-1]]
        row_ids = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
        )
        in_bounds = starts + self.k <= text_offsets[row_ids + 1]
        starts = starts[in_bounds]
        row_ids = row_ids[in_bounds]

        hashes = smer_hashes[last_smer:][starts]
        for shift in range(0, last_smer, self.s):
            hashes = hashes * np.uint64(_HASH_BASE) + smer_hashes[shift:][starts]
        counts = np.bincount(row_ids, minlength=len(texts))
        fallback_rows = np.flatnonzero(counts == 0)
        insert_at = np.searchsorted(row_ids, fallback_rows)
        fallback_hashes = np.array(
            [
                xxhash.xxh3_64_intdigest(texts[row].as_py().encode())
                for row in fallback_rows
            ],
            np.uint64,
        )
        positions = np.insert(starts - text_offsets[row_ids], insert_at, 0)
        hashes = np.insert(hashes, insert_at, fallback_hashes)
        return _Anchors(
            positions, hashes.view(np.int64), lengths_to_offsets(np.maximum(counts, 1))
        )


DEFAULT_SYNCMER_CONFIG = SyncmerConfig()


def with_fingerprints(
    docs: DataFrame,
    syncmers: SyncmerConfig = DEFAULT_SYNCMER_CONFIG,
    text: str = "text",
) -> DataFrame:
    """Add each text's ``anchors`` (zero-based ``position`` and ``hash``) and their digest, ``fingerprint``."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        anchors = syncmers.anchors(texts)
        anchor_structs = struct_array(
            position=anchors.positions.astype(np.int32), hash=anchors.hashes
        )
        return struct_array(
            fingerprint=anchors.digests(),
            anchors=list_array(anchor_structs, anchors.offsets),
        )

    result_type = "fingerprint string, anchors array<struct<position: int, hash: long>>"
    return with_struct_fields(
        docs,
        apply_text_kernel(
            compute_fingerprints, result_type, text, portion_bytes=_CHUNK_BYTES
        ),
    )


def compare_texts(
    df: DataFrame,
    columns_by_label: dict[str, str],
    syncmers: SyncmerConfig = DEFAULT_SYNCMER_CONFIG,
    text: str = "text",
) -> DataFrame:
    """Compare each row's text with the other text columns named in ``columns_by_label``.

    Adds the text's ``fingerprint`` and ``n_anchors``, plus ``<label>_fingerprint`` and ``near_<label>`` for each label.
    ``near_<label>`` is the Jaccard similarity of the two anchor sets. It is 1 for equal texts, even empty or null ones.
    """
    labels = list(columns_by_label)

    def compare(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        anchors = syncmers.anchors(texts)
        anchor_sets = anchors.sets()
        fields = {
            "fingerprint": anchors.digests(),
            "n_anchors": np.diff(anchors.offsets),
        }
        for label, other_anchors in zip(labels, map(syncmers.anchors, other_texts)):
            pairs = list(zip(anchor_sets, other_anchors.sets()))
            overlap = np.array(
                [
                    len(np.intersect1d(left, right, assume_unique=True))
                    for left, right in pairs
                ]
            )
            fields[f"{label}_fingerprint"] = other_anchors.digests()
            fields[f"near_{label}"] = overlap / (
                np.array([len(left) + len(right) for left, right in pairs]) - overlap
            )
        return struct_array(**fields)

    comparison_fields = (
        f", {label}_fingerprint string, near_{label} double" for label in labels
    )
    result_type = f"fingerprint string, n_anchors long{''.join(comparison_fields)}"
    other_columns = map(sanitize_text, columns_by_label.values())
    return with_struct_fields(
        df,
        apply_text_kernel(
            compare, result_type, text, *other_columns, portion_bytes=_CHUNK_BYTES
        ),
    )


def find_duplicate_passages(
    docs: DataFrame,
    min_chars: int = 200,
    max_gap: int = 100,
    syncmers: SyncmerConfig = DEFAULT_SYNCMER_CONFIG,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find passages that duplicate earlier text in the corpus, using positional anchor matching.

    Each anchor is joined only to its first occurrence, ordered by key and position, so the cost is linear however often
    a passage is copied. Matches with the same source and shift, at most ``max_gap`` code points apart, form a passage.
    Returns the key, ``start``, ``length``, ``source_key``, ``source_start`` and the number of ``anchors`` for passages
    of at least ``min_chars`` code points. Null keys sort first, and rows with the same key and text count once.
    """
    texts = docs.select(
        document_identity(key, text).alias("doc"), col(text).alias("text")
    )
    anchors = materialize(
        with_fingerprints(texts, syncmers).select("doc", inline_outer("anchors")),
        "anchors",
    )
    location = struct("doc", "position")
    first_occurrences = (
        anchors.groupBy("hash")
        .agg(F.min(location).alias("first"), count("*").alias("count"))
        .filter("count > 1")
    )
    matches = null_safe_join(anchors, first_occurrences, ["hash"]).filter(
        location != col("first")
    )
    matches = matches.selectExpr(
        "doc", "first.doc AS source", "first.position - position AS shift", "position"
    )

    alignment_window = Window.partitionBy("doc", "source", "shift").orderBy("position")
    after_gap = col("position") - lag("position").over(alignment_window) > max_gap
    return (
        matches.distinct()
        .withColumn("after_gap", after_gap)
        .withColumn("passage", count_if("after_gap").over(alignment_window))
        .groupBy("doc", "source", "shift", "passage")
        .agg(
            F.min("position").alias("start"),
            F.max("position").alias("last"),
            count("*").alias("anchors"),
        )
        .select(
            col("doc.key").alias(key),
            "start",
            (col("last") + syncmers.k - col("start")).alias("length"),
            col("source.key").alias("source_key"),
            (col("start") + col("shift")).alias("source_start"),
            "anchors",
        )
        .filter(col("length") >= min_chars)
    )
