"""Segmentation lattice for a batch of words, with path sampling by perturbed A* search.

Nodes are byte positions within a word, and edges are the pieces that start at them. Pieces never cross word boundaries,
so a text's lattice is the concatenation of its word lattices, and each distinct word is processed once per batch.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from buyerlens.llm.arrays import (
    strings_to_buffers,
    splitmix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from buyerlens.llm.pieces import Vocabulary

WORD_END = -1


class PieceTrie:
    """Byte trie of the ordinary pieces, serialized as an edge list and expanded to a transition table on first use."""

    def __init__(self, vocabulary: Vocabulary):
        children: dict[int, int] = {}
        piece_by_node = {}
        surfaces = vocabulary.surfaces.to_pylist()
        for piece_id in np.flatnonzero(vocabulary.ordinary):
            node = 0
            for byte in surfaces[piece_id]:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            piece_by_node[node] = piece_id
        self._edges = np.array(list(children))
        self._piece_at = np.full(len(children) + 1, -1, np.int32)
        self._piece_at[list(piece_by_node)] = list(piece_by_node.values())
        self._table = None

    def matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start offsets and ids of all pieces that match within a word, grouped by length starting at 1."""
        if self._table is None:
            self._table = np.zeros(
                len(self._piece_at) * 256, np.min_scalar_type(len(self._piece_at))
            )
            self._table[self._edges] = np.arange(1, len(self._piece_at))
        matches = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        while len(starts):
            nodes = self._table.take(
                nodes * 256 + data[len(matches) :].take(starts)
            ).astype(np.intp)
            piece_ids = self._piece_at.take(nodes)
            hits = np.flatnonzero(piece_ids >= 0)
            matches.append((starts[hits], piece_ids[hits]))
            active = np.flatnonzero(
                (nodes > 0) & (starts + len(matches) < word_ends[starts])
            )
            starts, nodes = starts[active], nodes[active]
        return matches


class Lattice:
    """Segmentation lattice with edges grouped by source node, longest piece first, and their transition probabilities.

    A path's probability is proportional to the product of its piece probabilities raised to the power ``alpha``.
    """

    def __init__(
        self, words: pa.Array, vocabulary: Vocabulary, trie: PieceTrie, alpha: float
    ):
        data, self.word_starts = strings_to_buffers(words)
        word_ends = self.word_starts[1:][offsets_to_segment_ids(self.word_starts)]
        matches = trie.matches(data, word_ends)
        degrees = np.zeros(len(data), np.int64)
        for starts, _ in matches:
            degrees[starts] += 1
        unmatched = np.flatnonzero(degrees == 0)
        degrees[unmatched] = 1

        self.first_edge = lengths_to_offsets(degrees)
        self.piece = np.empty(self.first_edge[-1], np.int32)
        next_slot = self.first_edge[:-1].copy()
        for starts, piece_ids in [
            (unmatched, vocabulary.id_of_byte[data[unmatched]]),
            *reversed(matches),
        ]:
            self.piece[next_slot[starts]] = piece_ids
            next_slot[starts] += 1
        sources = offsets_to_segment_ids(self.first_edge)
        self.target = sources + np.diff(
            strings_to_buffers(vocabulary.surfaces)[1]
        ).take(self.piece)
        self.target[self.target == word_ends[sources]] = WORD_END
        self.log_prob = self._normalised(
            (alpha * vocabulary.log_probs).take(self.piece), degrees
        )
        self._share_up_to = self._accumulated(degrees)

    def _normalised(self, log_weights: np.ndarray, degrees: np.ndarray) -> np.ndarray:
        """Convert edge log-weights to transition log-probabilities with a backward pass over all words at once.

        Each edge is weighted by the total weight of all paths from its target to the end of the word.
        """
        lengths = np.diff(self.word_starts)
        ends = self.word_starts[1:]
        log_beta = np.zeros(len(degrees) + 1)
        for distance in range(1, lengths.max(initial=0) + 1):
            ends = ends[lengths >= distance]
            lengths = lengths[lengths >= distance]
            nodes = ends - distance
            counts = degrees[nodes]
            edges = concat_ranges(self.first_edge[nodes], counts)
            offsets = lengths_to_offsets(counts)[:-1]
            scores = log_weights[edges] + log_beta[self.target[edges]]
            maxes = np.maximum.reduceat(scores, offsets)
            log_beta[nodes] = totals = maxes + np.log(
                np.add.reduceat(np.exp(scores - maxes.repeat(counts)), offsets)
            )
            log_weights[edges] = scores - totals.repeat(counts)
        return log_weights

    def _accumulated(self, degrees: np.ndarray) -> np.ndarray:
        cdf = np.exp(self.log_prob)
        nodes = np.arange(len(degrees))
        for position in range(1, degrees.max(initial=0) - 1):
            nodes = nodes[degrees[nodes] > position + 1]
            edges = self.first_edge[nodes] + position
            cdf[edges] += cdf[edges - 1]
        cdf[self.first_edge[1:] - 1] = np.inf
        return cdf

    def draw(self, word_ids: np.ndarray, seeds: np.ndarray) -> "Draw":
        """Sample one path per word, using the corresponding seed as the only source of randomness."""
        steps = []
        lengths = np.zeros(len(word_ids), np.int64)
        path_ids = np.arange(len(word_ids))
        nodes = self.word_starts.take(word_ids)
        while len(path_ids):
            seeds = splitmix64(seeds)
            uniforms = (seeds >> 11).view(np.int64) * 2.0**-53
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(self._share_up_to[edges] <= uniforms)
            while len(pending):
                edges[pending] += 1
                pending = pending[
                    self._share_up_to[edges[pending]] <= uniforms[pending]
                ]
            steps.append((path_ids, edges))
            lengths[path_ids] = len(steps)
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != WORD_END)
            path_ids = path_ids[active]
            nodes = nodes[active]
            seeds = seeds[active]
        offsets = lengths_to_offsets(lengths)
        path = np.empty(offsets[-1], np.int64)
        for step, (path_ids, edges) in enumerate(steps):
            path[step:][offsets[path_ids]] = edges
        return Draw(path, offsets)

    def other_edges(self, node: int, excluded: Sequence[int]) -> list[int]:
        return [
            edge
            for edge in range(self.first_edge[node], self.first_edge[node + 1])
            if edge not in excluded
        ]

    def finish_word(
        self, node: int, excluded: Sequence[int], rng: np.random.Generator
    ) -> list[int]:
        """Sample a path from ``node`` to the end of its word whose first edge is not in ``excluded``."""
        allowed = self.other_edges(node, excluded)
        path = [
            allowed[(self.log_prob[allowed] + rng.gumbel(size=len(allowed))).argmax()]
        ]
        while (node := self.target[path[-1]]) != WORD_END:
            edge = self.first_edge[node]
            uniform = rng.random()
            while self._share_up_to[edge] <= uniform:
                edge += 1
            path.append(edge)
        return path


class Draw(NamedTuple):
    """Concatenated paths sampled for a sequence of words, with the start offset of each word's path."""

    edges: np.ndarray
    offsets: np.ndarray


class _Hypothesis(NamedTuple):
    """The set of paths that follow ``prefix`` to ``node`` and then take an edge not in ``barred``.

    ``word`` is the index within the text of the word that contains ``node``.
    """

    cost: float
    log_prefix: float
    word: int
    node: int
    barred: tuple[int, ...]
    prefix: np.ndarray


def gumbel_top_k(
    lattice: Lattice,
    word_ids: np.ndarray,
    draws: Sequence[Draw],
    rng: np.random.Generator,
) -> tuple[list[np.ndarray], list[float], float]:
    """Sample distinct paths through a text's words, up to one for each independent sample in ``draws``.

    Each path's key is its log-probability plus Gumbel noise, and the paths with the largest keys form a sample without
    replacement (Kool, van Hoof and Welling, 2019). Noise is generated top-down, as in A* sampling (Maddison, Tarlow and
    Minka, 2014): a hypothesis's cost is the negated maximum key of its paths, and the path with that key is an ordinary
    sample from them. The search therefore pops the lowest-cost hypothesis, completes it from a draw, and pushes the
    deviations from that path onto the priority queue.

    Returns the paths in descending key order, their log-probabilities, and the largest key not in the sample.
    """
    if not len(word_ids):
        return [np.zeros(0, np.int64)], [0.0], -np.inf
    heap = [
        _Hypothesis(
            -rng.gumbel(),
            0.0,
            0,
            lattice.word_starts[word_ids[0]],
            (),
            np.zeros(0, np.int64),
        )
    ]
    paths, log_probs = [], []
    while heap and len(paths) < len(draws):
        best = heapq.heappop(heap)
        draw = draws[len(paths)]
        remaining_edges = draw.edges[draw.offsets[best.word + 1] : draw.offsets[-1]]
        path = np.concatenate(
            [
                best.prefix,
                lattice.finish_word(best.node, best.barred, rng),
                remaining_edges,
            ]
        )
        suffix = path[len(best.prefix) :]
        step_log_probs = lattice.log_prob[suffix]
        prefix_log_probs = np.concatenate([[best.log_prefix], step_log_probs]).cumsum()
        paths.append(path)
        log_probs.append(prefix_log_probs[-1])

        first_step_excluded = (*best.barred, suffix[0])
        deviation_probs = np.abs(np.expm1(step_log_probs))
        deviation_probs[0] = np.exp(
            lattice.log_prob[lattice.other_edges(best.node, first_step_excluded)]
        ).sum()
        steps = deviation_probs.nonzero()[0]
        costs = (
            np.log(rng.standard_exponential(len(steps)) / deviation_probs[steps])
            - prefix_log_probs[steps]
        )
        # At most this many hypotheses can still reach the top of the heap.
        for _ in range(min(len(steps), len(draws) - len(paths) + 1)):
            min_idx = costs.argmin()
            step = steps[min_idx]
            word_idx = best.word + np.count_nonzero(
                lattice.target[suffix[:step]] == WORD_END
            )
            node = lattice.first_edge.searchsorted(suffix[step], "right") - 1
            excluded = (suffix[step],) if step else first_step_excluded
            cost = np.logaddexp(best.cost, costs[min_idx])
            prefix = path[: len(best.prefix) + step]
            heapq.heappush(
                heap,
                _Hypothesis(
                    cost, prefix_log_probs[step], word_idx, node, excluded, prefix
                ),
            )
            costs[min_idx] = np.inf
    return paths, log_probs, -heap[0].cost if heap else -np.inf


def log_inclusion(log_probs: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return each path's log inclusion probability, i.e. the log-probability that its key exceeds the threshold."""
    margins = log_probs - thresholds
    return np.where(
        margins < -30, margins, np.log(-np.expm1(-np.exp(margins.clip(-30, 30))))
    )
