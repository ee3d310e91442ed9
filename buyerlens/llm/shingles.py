"""Word shingle sets and their partition-based signatures for set similarity joins. Runs entirely on executors."""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from buyerlens.llm.arrays import (
    WHITESPACE,
    binary_array,
    hash_tokens,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segmented_unique,
    tokenize,
)

_WORD_BYTES = bytes(byte not in WHITESPACE for byte in range(256))
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class ShingleSets(NamedTuple):
    """A batch of sorted token sets, stored as one flat array with per-set offsets."""

    tokens: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set as two int64 values."""
        digests = b"".join(
            map(xxhash.xxh3_128_digest, np.split(self.tokens, self.offsets[1:-1]))
        )
        return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _shingle_windows(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one word array per shingle position, plus per-text offsets. Short texts are zero-padded to ``width``."""
    lengths = np.diff(offsets)
    text_starts = offsets[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(words) + width * len(lengths), words.dtype)
    padded[concat_ranges(text_starts, lengths)] = words
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingle_starts = concat_ranges(text_starts, counts)
    return [
        padded[position:][shingle_starts] for position in range(width)
    ], lengths_to_offsets(counts)


def build_hashed_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's distinct shingles as 64-bit hashes."""
    words, offsets = tokenize(pc.ascii_lower(texts), _WORD_BYTES)
    (hashes, *remaining_columns), offsets = _shingle_windows(
        hash_tokens(words), offsets, width
    )
    for column in remaining_columns:
        hashes = hashes * _HASH_BASE + column
    return ShingleSets(*segmented_unique(splitmix64(hashes), offsets))


def build_exact_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return each text's distinct shingles as collision-free dictionary ids, comparable only within this call."""
    words, offsets = tokenize(pc.ascii_lower(texts), _WORD_BYTES)
    columns, offsets = _shingle_windows(words.indices.to_numpy() + 1, offsets, width)
    word_ids = np.column_stack(columns)
    shingles = binary_array(
        word_ids.ravel().view(np.uint8),
        np.arange(len(word_ids) + 1) * width * word_ids.itemsize,
    )
    return ShingleSets(
        *segmented_unique(shingles.dictionary_encode().indices.to_numpy(), offsets)
    )


class BandPlacements(NamedTuple):
    """One entry per set for each size band in which it may match another set."""

    row: np.ndarray
    band: np.ndarray
    at_home: np.ndarray
    # Maximum symmetric difference in this band: to any match, and to a match of equal or smaller size, respectively.
    distance: np.ndarray
    probe_distance: np.ndarray


class Segments(NamedTuple):
    """Flattened segments of all placements, along with their tokens and each token's segment index."""

    placement: np.ndarray
    number: np.ndarray
    signature: np.ndarray
    segment_of_token: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class SizeBandPartitioning:
    """Group sets into size bands, each of which partitions the hash range into its own number of segments.

    Band b holds sets of 2^b to 2^(b + 1) - 1 tokens. Two sets are compared in the band of the smaller one.
    """

    threshold: Fraction

    def _distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def _largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.threshold.denominator // self.threshold.numerator

    def segment_counts(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's segment count, 25% above the pigeonhole bound so that frequent segments can be skipped."""
        max_size = 2 ** (bands + 1) - 1
        return self._distance(max_size, self._largest_partner(max_size)) * 5 // 4 + 1

    def placements(self, sizes: np.ndarray) -> BandPlacements:
        min_match_size = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        min_band, own_band = (
            np.frexp(size)[1].astype(np.int64) - 1 for size in (min_match_size, sizes)
        )
        counts = np.where(sizes > 0, own_band - min_band + 1, 0)
        rows = offsets_to_segment_ids(lengths_to_offsets(counts))
        bands = concat_ranges(min_band, counts)
        size = sizes[rows]
        is_own_band = bands == own_band[rows]
        capped_size = np.minimum(size, 2 ** (bands + 1) - 1)
        max_match_size = np.where(is_own_band, self._largest_partner(size), capped_size)
        return BandPlacements(
            rows,
            bands,
            is_own_band,
            self._distance(size, max_match_size),
            self._distance(size, capped_size),
        )

    def segments(
        self, sets: ShingleSets, rows: np.ndarray, bands: np.ndarray
    ) -> Segments:
        """Split each placement into segments and compute their signatures.

        A signature is a hash of the segment's band and index plus the sum of its tokens, so a token can be deleted by
        subtracting it.
        """
        counts = self.segment_counts(bands)
        sizes = sets.sizes[rows]
        offsets = lengths_to_offsets(counts)
        placement_ids = offsets_to_segment_ids(offsets)
        segment_numbers = np.arange(offsets[-1]) - offsets[placement_ids]
        signatures = splitmix64(
            (segment_numbers * 64 + bands[placement_ids]).view(np.uint64)
        )
        tokens = sets.tokens[concat_ranges(sets.offsets[rows], sizes)]
        segment_of_token = (
            (tokens >> 33).view(np.int64) * counts.repeat(sizes) >> 31
        ) + offsets[:-1].repeat(sizes)
        np.add.at(signatures, segment_of_token, tokens)
        return Segments(
            placement_ids,
            segment_numbers,
            signatures.view(np.int64),
            segment_of_token,
            tokens.view(np.int64),
        )
