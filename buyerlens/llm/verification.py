"""Exact verification of candidate text pairs, without materializing a row or a copy of the texts per pair.

Each text is a node with an integer ID, and 64 consecutive nodes form a bitmap word. A candidate row pairs the nodes in
``probe_mask`` of ``probe_word`` with those in ``mask`` of ``word``. Words are grouped into blocks, and a task processes
one tile: the candidates between two blocks, plus a single copy of each text they reference.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
)

from buyerlens.llm.arrays import lengths_to_offsets, concat_ranges
from buyerlens.llm.shingles import ShingleSets, build_exact_sets
from buyerlens.support.bounded import bit_mask

_WORD_BITS = 6
_BLOCK_BITS = 8
# Sets with at least 2**this many tokens get more widely spaced node IDs, which bounds the token count per block.
_SPARSE_BLOCK_MIN_BITS = 11
_TILE_KEY = ("probe_block", "word_block")


def to_spaced_node_id(ordinal: Column, size: Column) -> Column:
    """Return the node ID for a set of ``size`` tokens. ``ordinal`` must increase with the bit length of ``size``."""
    spacing = least(
        greatest(length(F.bin(size)) - _SPARSE_BLOCK_MIN_BITS, lit(0)), lit(_BLOCK_BITS)
    )
    return call_function("shiftleft", ordinal, spacing)


def bitmap_word_index(node_col: str) -> Column:
    return shiftright(node_col, _WORD_BITS)


def is_in_probe_block() -> Column:
    """Return whether a row's ``word`` is in the same block as its ``probe``."""
    return shiftright("probe", _BLOCK_BITS) == shiftright(
        "word", _BLOCK_BITS - _WORD_BITS
    )


def _find_set_bits(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each set bit and its bit offset within that row's concatenated masks."""
    return np.nonzero(
        np.unpackbits(
            masks.astype("<i8").view(np.uint8).reshape(len(masks), -1),
            1,
            bitorder="little",
        )
    )


def _distinct_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe and partner node IDs of a tile's distinct candidate pairs, in sorted order."""
    probe_words = tile["probe_word"].to_numpy()
    words = tile["word"].to_numpy()
    words_per_block = 2 ** (_BLOCK_BITS - _WORD_BITS)
    rows, bits = _find_set_bits(tile["probe_mask"].to_numpy())
    probes = (probe_words[rows] % words_per_block << _WORD_BITS) + bits
    pair_bitmap = np.zeros((2**_BLOCK_BITS, words_per_block), np.int64)
    np.bitwise_or.at(
        pair_bitmap,
        (probes, words[rows] % words_per_block),
        tile["mask"].to_numpy()[rows],
    )
    return tuple(
        (tile[block][0].as_py() << _BLOCK_BITS) + offsets
        for block, offsets in zip(_TILE_KEY, _find_set_bits(pair_bitmap))
    )


def _union_similar_pairs(
    sets: ShingleSets,
    components: np.ndarray,
    probes: np.ndarray,
    partners: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Union the components of pairs that meet the Jaccard threshold, keeping the smallest label.

    Pairs already in the same component are skipped.
    """
    numerator, denominator = threshold.as_integer_ratio()
    components, sizes = components.copy(), sets.sizes
    in_probe = np.zeros(sets.tokens.max() + 1, bool)
    starts = np.flatnonzero(np.diff(probes, prepend=-1))
    for probe, pending in zip(probes[starts], np.split(partners, starts[1:])):
        probe_tokens = sets.tokens[sets.offsets[probe] : sets.offsets[probe + 1]]
        in_probe[probe_tokens], batch_size = True, 2
        while len(pending := pending[components[pending] != components[probe]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            hits = in_probe.take(
                sets.tokens[concat_ranges(sets.offsets[batch], sizes[batch])]
            )
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            similar = batch[
                denominator * overlap
                >= numerator * (sizes[probe] + sizes[batch] - overlap)
            ]
            for label in np.unique(components[similar]):
                components[components == max(label, components[probe])] = min(
                    label, components[probe]
                )
        in_probe[probe_tokens] = False
    return components


def verified_links(
    candidates: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    both_ways: bool,
) -> DataFrame:
    """Return edges ``(a, b)`` between labels that give the same connectivity as all similar candidate pairs.

    ``texts`` holds each ``node``'s ``text`` and the ``label`` of its known connected component. Unless ``both_ways`` is
    set, a probe is compared only with the sets that precede it when ordered by size and node ID.
    """
    numerator, denominator = threshold.as_integer_ratio()

    def verify_tile(masks: pa.Table, members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        nodes = members["node"].to_numpy()
        labels = members["label"].to_numpy()
        sets = build_exact_sets(members["text"].combine_chunks(), width)
        probes, partners = np.searchsorted(nodes, _distinct_pairs(masks))

        probe_sizes = sets.sizes[probes]
        partner_sizes = sets.sizes[partners]
        eligible = denominator * np.minimum(
            probe_sizes, partner_sizes
        ) >= numerator * np.maximum(probe_sizes, partner_sizes)
        if not both_ways:
            eligible &= (partner_sizes < probe_sizes) | (
                partner_sizes == probe_sizes
            ) & (partners < probes)
        components = _union_similar_pairs(
            sets, labels, probes[eligible], partners[eligible], threshold
        )
        unique_labels, indices = np.unique(labels, return_index=True)
        return pa.table({"a": components[indices], "b": unique_labels}).filter(
            components[indices] != unique_labels
        )

    blocks = (
        shiftright(word, _BLOCK_BITS - _WORD_BITS) for word in ("probe_word", "word")
    )
    masks = (
        candidates.groupBy("probe_word", "probe_mask", "word")
        .agg(bit_or("mask").alias("mask"))
        .filter("probe_word != word OR bit_count(probe_mask | mask) > 1")
        .withColumns(dict(zip(_TILE_KEY, blocks)))
    )
    first_node = shiftleft("word", _WORD_BITS)
    word_nodes = sequence(first_node, first_node + 2**_WORD_BITS - 1)
    selected_nodes = F.filter(
        word_nodes, lambda node: bit_mask(node).bitwiseAND(col("mask")) != 0
    )
    members = (
        masks.selectExpr(
            *_TILE_KEY, "stack(2, probe_word, probe_mask, word, mask) AS (word, mask)"
        )
        .groupBy(*_TILE_KEY, "word")
        .agg(bit_or("mask").alias("mask"))
        .select(
            *(col(block).alias(block) for block in _TILE_KEY),
            explode(selected_nodes).alias("node"),
        )
        .join(texts.select("node", "label", "text"), "node")
    )
    return (
        masks.groupBy(*_TILE_KEY)
        .cogroup(members.groupBy(*_TILE_KEY))
        .applyInArrow(verify_tile, "a long, b long")
    )
