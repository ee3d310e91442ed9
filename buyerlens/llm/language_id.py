"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Moffat, 1990).

Each language has a context tree that stores next-byte counts for each byte context. A byte is encoded in the longest
context where it was observed, after an escape from each longer context, using PPM method C with exclusion. Counts are
frozen after training, so a text's code length is exact and independent of other texts. The predicted language is the
one with the shortest code length.

An n-gram is packed into an integer of 9-bit symbols (byte value plus 1), with the most recent byte in the lowest bits.
Dropping the lowest symbol gives its context; dropping the highest gives the same byte in the next shorter context.
"""

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    shiftright,
)

from buyerlens.llm.arrays import (
    strings_to_buffers,
    apply_text_kernel,
    iter_chunks,
    segmented_sum,
    struct_array,
    sanitize_text,
)
from buyerlens.llm.tables import with_struct_fields
from buyerlens.support.bounded import create_local_dataframe
from buyerlens.support.ranking import numbered
from buyerlens.support.scratch import scratch_workspace

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_ORDER = 6
_SYMBOL_BITS = 9
# Number of n-grams a task buffers before emitting partial counts.
_MAX_BUFFERED_NGRAMS = 2**20


def _last_symbols(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & (2 ** (_SYMBOL_BITS * count) - 1)


def _context_lengths(ngrams: np.ndarray) -> np.ndarray:
    """Return the context length of each n-gram."""
    return np.searchsorted(
        2 ** (_SYMBOL_BITS * np.arange(1, MAX_ORDER + 1)), ngrams, "right"
    )


def _longest_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract the n-gram ending at each byte, with up to ``order`` bytes of context.

    Returns the distinct n-grams, each byte's index into them, and the text offsets.
    """
    data, offsets = strings_to_buffers(texts)
    symbols = data.astype(np.int64) + 1
    ngrams = symbols.copy()
    starts = offsets[offsets < len(data)]
    for _ in range(order):
        ngrams[1:] = (ngrams[:-1] << _SYMBOL_BITS) | symbols[1:]
        ngrams[starts] = symbols[starts]
    encoded = pa.array(ngrams).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy().astype(np.intp),
        offsets,
    )


def _lookup_sorted(
    keys: np.ndarray,
    values: np.ndarray,
    queries: np.ndarray,
    default: np.ndarray | float,
) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(default, queries.shape)
    indices = np.searchsorted(keys, queries).clip(max=len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], default)


class _ContextLevel(NamedTuple):
    """One level of a context tree, with the code length in bits of each n-gram and each context's escape."""

    ngrams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def _build_context_tree(ngram_counts: pa.Table, order: int) -> list[_ContextLevel]:
    """Build a context tree of code lengths from counts sorted by n-gram.

    After an escape, bytes observed in the escaped context are excluded. Their probability mass in the shorter context
    depends only on the escaped context, so the exclusion adjustment is included in its escape cost.

    The ``seen`` and ``kinds`` columns hold the total and distinct counts of bytes following an n-gram's context. Both
    include pruned n-grams, so pruned counts are assigned to the escape.
    """
    tree = []
    orders = _context_lengths(ngram_counts["ngram"].to_numpy())
    columns = [
        ngram_counts[name].to_numpy() for name in ("ngram", "count", "seen", "kinds")
    ]
    for length in range(order + 1):
        ngrams, counts, context_counts, distinct_counts = (
            column[orders == length] for column in columns
        )
        contexts, first_idx, context_idx = np.unique(
            ngrams >> _SYMBOL_BITS, return_index=True, return_inverse=True
        )
        totals = (context_counts + np.where(distinct_counts < 256, distinct_counts, 0))[
            first_idx
        ]
        escapes = totals - np.bincount(context_idx, counts)
        excluded_mass = np.bincount(context_idx, np.exp2(-_code_lengths(tree, ngrams)))
        escape_weights = np.divide(
            escapes / totals,
            1 - excluded_mass,
            out=np.ones(len(contexts)),
            where=escapes > 0,
        )
        tree.append(
            _ContextLevel(
                ngrams,
                np.log2(totals[context_idx] / counts),
                contexts,
                -np.log2(escape_weights),
            )
        )
    return tree


def _code_lengths(tree: list[_ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte.

    An escape from the empty context falls back to a uniform distribution over all 256 bytes.
    """
    bits = np.full(len(ngrams), 8.0)
    orders = _context_lengths(ngrams)
    for length, level in enumerate(tree):
        suffixes = _last_symbols(ngrams, length + 1)
        backoff_bits = bits + _lookup_sorted(
            level.contexts, level.escape_bits, suffixes >> _SYMBOL_BITS, 0.0
        )
        bits = np.where(
            orders >= length,
            _lookup_sorted(level.ngrams, level.bits, suffixes, backoff_bits),
            bits,
        )
    return bits


class LanguageModel(NamedTuple):
    """A trained PPM model with one frozen context tree per language, sorted by language name."""

    order: int
    trees: dict[str, list[_ContextLevel]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits, with one row per text and one column per language."""
        ngrams, ngram_idx, offsets = _longest_ngrams(texts, self.order)
        # Sort the n-grams first; looking up sorted keys is several times faster.
        ngrams, inverse = np.unique(ngrams, return_inverse=True)
        bits = [
            segmented_sum(_code_lengths(tree, ngrams)[inverse][ngram_idx], offsets)
            for tree in self.trees.values()
        ]
        return np.column_stack(bits)


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by(["lang", "ngram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns({"count_sum": "count"}).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in iter_chunks(texts):
                    ngrams, ngram_idx, _ = _longest_ngrams(texts[chunk], order)
                    counts = {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "ngram": ngrams,
                        "count": np.bincount(ngram_idx),
                    }
                    buffer.append(pa.table(counts))
                    if sum(map(len, buffer)) > _MAX_BUFFERED_NGRAMS:
                        yield from merge_counts(buffer)
                        buffer = []
        if buffer:
            yield from merge_counts(buffer)

    longest_df = labelled_df.mapInArrow(
        count_partition, "lang string, ngram long, count long"
    )
    longest_df = longest_df.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    suffixes = (
        col("ngram").bitwiseAND(2 ** (_SYMBOL_BITS * (length + 1)) - 1)
        for length in range(order + 1)
    )
    all_orders_df = longest_df.withColumn(
        "ngram", explode(array_distinct(array(*suffixes)))
    )
    return all_orders_df.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))


def _prune_ngrams(
    counts_df: DataFrame, sizes: dict[str, int], budget: int
) -> DataFrame:
    """Keep the most frequent n-grams of each language, up to ``budget`` in total.

    The budget is split evenly across languages, and unused quota is redistributed.
    """
    if budget < len(sizes):
        raise ValueError(f"{budget} n-grams are too few for {len(sizes)} languages")
    log.warning(
        "The language model keeps %d of %d n-grams; raise max_ngrams to keep more",
        budget,
        sum(sizes.values()),
    )
    quotas = {}
    for name in sorted(sizes, key=lambda name: (sizes[name], name)):
        quotas[name] = min(sizes[name], budget // (len(sizes) - len(quotas)))
        budget -= quotas[name]
    quotas_df = create_local_dataframe(
        counts_df.sparkSession, list(quotas.items()), "lang string, share long"
    )
    # Break ties in favour of shorter n-grams so that every retained n-gram's suffixes are retained too.
    ranked_df = numbered(counts_df, "lang", [desc("count"), "ngram"], "place")
    return (
        ranked_df.join(broadcast(quotas_df), "lang")
        .filter("place <= share")
        .drop("place", "share")
    )


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    max_ngrams: int = 2_000_000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a PPM model with contexts of up to ``order`` bytes on all texts that have a language label.

    The model is sent to every task, so it is capped at ``max_ngrams`` n-grams. If the total across languages exceeds
    the cap, the rarest n-grams are pruned from the largest trees, down to a common size at which the model just fits,
    and a warning is logged. Retained n-grams keep the code lengths from the unpruned counts, and pruned n-grams are
    encoded through an escape. Null and empty texts are ignored, and duplicate rows are counted each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}")
    labelled_df = docs.select(
        col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).dropna()
    with scratch_workspace(docs.sparkSession, "contexts") as store:
        counts_df = store(_count_ngrams(labelled_df, order))
        sizes = dict(counts_df.groupBy("lang").count().collect())
        # A context has at most 256 n-grams, so each window partition is small.
        window = Window.partitionBy("lang", shiftright("ngram", _SYMBOL_BITS))
        counts_df = counts_df.withColumns(
            {"seen": F.sum("count").over(window), "kinds": F.count("*").over(window)}
        )
        if sum(sizes.values()) > max_ngrams:
            counts_df = _prune_ngrams(counts_df, sizes, max_ngrams)
        counts = counts_df.toArrow().sort_by("ngram")

    trees = {
        name: _build_context_tree(counts.filter(pc.equal(counts["lang"], name)), order)
        for name in sorted(sizes)
    }
    return LanguageModel(order, trees)


def with_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the language prediction columns ``lang_pred``, ``score`` and ``bits_per_byte`` without a shuffle.

    ``lang_pred`` is the language with the shortest code length for the whole text, with ties broken by name. ``score``
    is its posterior probability under a uniform prior. ``bits_per_byte`` is its code length per byte, which is high for
    text that matches no trained language. The columns are ``und``, 0 and null if the text is null or has no letters, or
    if the model has no languages.
    """

    def predict_language(texts: pa.Array) -> pa.Array:
        is_scorable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        ) & bool(model.trees)
        bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        return struct_array(
            lang_pred=pa.array([UNDETERMINED, *model.trees]).take(
                np.where(is_scorable, bits.argmin(axis=1) + 1, 0)
            ),
            score=is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            bits_per_byte=pa.array(
                min_bits / pc.binary_length(texts).to_numpy().clip(min=1),
                mask=~is_scorable,
            ),
        )

    return with_struct_fields(
        docs,
        apply_text_kernel(
            predict_language,
            "lang_pred string, score double, bits_per_byte double",
            text,
        ),
    )
