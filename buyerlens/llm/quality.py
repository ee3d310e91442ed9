"""Text quality classifier based on NBSVM, an SVM with naive Bayes features (Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams: token unigrams, token bigrams and 4-grams of token shapes. The
binary features are scaled by the log-count ratio of the two classes, then L2-normalised. A linear model with hinge loss
is fitted by dual coordinate descent (Hsieh et al., 2008), and its margins are calibrated with Platt scaling.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, xxhash64

from buyerlens.llm.arrays import (
    WHITESPACE,
    strings_to_buffers,
    hash_tokens,
    list_array,
    splitmix64,
    lengths_to_offsets,
    apply_text_kernel,
    segmented_sum,
    segmented_unique,
    tokenize,
)
from buyerlens.support.bounded import prefilter_by_join_keys
from buyerlens.support.scratch import Materializer, scratch_workspace

FEATURE_BITS = 19
_FEATURES = 2**FEATURE_BITS
_NUM_FOLDS = 4
_MAX_EPOCHS = 200
_TOLERANCE = 0.05

# A token is either a run of alphanumeric and non-ASCII bytes, or a run of other non-whitespace symbols.
_TOKEN_CLASSES = bytes(
    0 if b in WHITESPACE else 1 if b > 127 or chr(b).isalnum() else 2
    for b in range(256)
)
# A token's shape encodes the kinds of its first and last bytes: symbol, digit, uppercase letter or any other letter.
_BYTE_KINDS = np.array(
    [
        3 if b > 127 or chr(b).islower() else chr(b).isalnum() + chr(b).isupper()
        for b in range(256)
    ]
)
_REPEAT_SHAPE = 17


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature indices of each text as a flat array, along with per-text offsets."""
    tokens, offsets = tokenize(texts, _TOKEN_CLASSES)

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[offsets[offsets < len(values)]] = 0
        return shifted

    unigrams = hash_tokens(tokens)
    data, bounds = strings_to_buffers(tokens.dictionary)
    shapes = 1 + 4 * _BYTE_KINDS[data[bounds[:-1]]] + _BYTE_KINDS[data[bounds[1:] - 1]]
    shapes = np.where(
        unigrams == lag(unigrams), _REPEAT_SHAPE, shapes[tokens.indices.to_numpy()]
    ).astype(np.uint64)
    shape_ngrams = shapes
    for _ in range(3):
        shape_ngrams = lag(shape_ngrams) << 5 | shapes
    hashes = np.column_stack(
        [unigrams, splitmix64(lag(unigrams)) + unigrams, splitmix64(shape_ngrams)]
    ).ravel()
    return segmented_unique(
        (hashes >> (64 - FEATURE_BITS)).astype(np.int32), 3 * offsets
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class QualityModel(NamedTuple):
    """NBSVM parameters: per-feature log-count ratios and weights, plus the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values = self.ratios.take(features)
        norms = np.sqrt(segmented_sum(values**2, offsets))
        return (
            segmented_sum(values * self.weights.take(features), offsets)
            / np.where(norms, norms, 1)
            + self.bias
        )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed log-count ratios from the feature counts of classes 0 and 1. Unseen features get 0."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + 2 / totals.sum()
    return np.log(frequencies[1] / frequencies[0])


def fit_linear_svm(
    rows: Sequence[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> QualityModel:
    """Fit a linear SVM by dual coordinate descent.

    The objective is half the squared L2 norm of the weights and bias, plus ``cost`` times the total hinge loss.
    """
    signs = 2.0 * labels - 1
    vectors = [
        sign * ratios[row] / (np.linalg.norm(ratios[row]) or 1)
        for row, sign in zip(rows, signs)
    ]
    hessian_diag = [vector @ vector + 1 for vector in vectors]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    full_set = active_set = np.arange(len(rows))
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(active_set).tolist():
            gradient = weights.take(rows[i]) @ vectors[i] + signs[i] * bias - 1
            step = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            if step:
                max_gradient = max(max_gradient, abs(gradient))
                duals[i] += step
                weights[rows[i]] += step * vectors[i]
                bias += step * signs[i]
        if max_gradient < _TOLERANCE and active_set is full_set:
            break
        # Shrinking heuristic: skip variables at a bound until the active set has converged.
        active_set = (
            full_set
            if max_gradient < _TOLERANCE
            else np.flatnonzero((duals > 0) & (duals < cost))
        )
    return QualityModel(ratios, weights, bias)


def _held_out_margins(
    rows: list[np.ndarray], labels: np.ndarray, counts: np.ndarray, cost: float
) -> np.ndarray:
    """Compute out-of-fold margins, excluding each fold from both the feature counts and the SVM fit."""
    folds = np.empty(len(rows), int)
    folds[np.argsort(labels, kind="stable")] = np.arange(len(rows)) % _NUM_FOLDS
    margins = np.zeros(len(rows))
    for fold in np.unique(folds):
        test, train = np.flatnonzero(folds == fold), np.flatnonzero(folds != fold)
        train_counts = counts.copy()
        for i in test:
            train_counts[labels[i], rows[i]] -= 1
        model = fit_linear_svm(
            [rows[i] for i in train],
            labels[train],
            log_count_ratios(train_counts),
            cost,
        )
        margins[test] = model.margins(
            np.concatenate([rows[i] for i in test]),
            lengths_to_offsets([len(rows[i]) for i in test]),
        )
    return margins


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds. Uninformative margins fall back to the class prior."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    prior = 0.0, np.log((positives + 1) / (negatives + 1))
    if not positives or not negatives:
        return prior
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    # Use a fixed upper bound on the Hessian so that, unlike Newton steps, updates cannot overshoot.
    step_matrix = 4 * np.linalg.pinv(design_matrix)
    coefficients = np.array(prior)
    for _ in range(5000):
        coefficients += step_matrix @ (targets - _sigmoid(design_matrix @ coefficients))
    return tuple(coefficients) if coefficients[0] > 0 else prior


def _count_features_by_class(examples: DataFrame) -> DataFrame:
    """Return the ``count`` of examples per ``cell``, the flattened index of a (class, feature) pair."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * _FEATURES, np.int64)
        for batch in batches:
            labels = (
                batch["label"]
                .to_numpy()
                .repeat(batch["features"].value_lengths().to_numpy())
            )
            np.add.at(
                totals, labels * _FEATURES + batch["features"].flatten().to_numpy(), 1
            )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "count": totals[cells]})

    partial_counts = examples.select("label", "features").mapInArrow(
        count_partition, "cell long, count long"
    )
    return partial_counts.groupBy("cell").agg(F.sum("count").alias("count"))


def _sample_examples(
    examples: DataFrame, max_rows: int, max_features: int
) -> DataFrame:
    """Sample examples in order of their ``draw`` hash, up to ``max_rows`` rows and ``max_features`` total features."""
    eligible = examples.filter(col("size") <= max_features)
    sizes = eligible.select("draw", "size").orderBy("draw").limit(max_rows).toArrow()
    draws = sizes["draw"].to_numpy()[sizes["size"].to_numpy().cumsum() <= max_features]
    return (
        eligible.filter(col("draw") <= int(draws[-1]))
        if len(draws)
        else eligible.limit(0)
    )


def _fit_calibrated_model(
    rows: list[np.ndarray], labels: np.ndarray, counts: np.ndarray, cost: float
) -> QualityModel:
    slope, intercept = _platt_scaling(
        _held_out_margins(rows, labels, counts, cost), labels
    )
    model = fit_linear_svm(rows, labels, log_count_ratios(counts), cost)
    return QualityModel(
        model.ratios, slope * model.weights, slope * model.bias + intercept
    )


def _fit_on_executor(
    sample_df: DataFrame, counts_df: DataFrame, cost: float
) -> QualityModel:
    """Fit the model in a single task and collect only the model. This is safe because both inputs are bounded."""

    def fit(sample: pa.Table, counts: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        by_class = np.bincount(
            counts["cell"].to_numpy(), counts["count"].to_numpy(), 2 * _FEATURES
        ).reshape(2, -1)
        model = _fit_calibrated_model(
            list(sample["features"].to_numpy()),
            sample["label"].to_numpy(),
            by_class,
            cost,
        )
        return pa.table({"model": [np.hstack(model).tobytes()]})

    grouped_sample, grouped_counts = (
        df.withColumn("all", lit(0)).groupBy("all") for df in (sample_df, counts_df)
    )
    serialized = (
        grouped_sample.cogroup(grouped_counts)
        .applyInArrow(fit, "model binary")
        .toArrow()["model"]
        .to_pylist()
    )
    params = np.frombuffer(serialized[0]) if serialized else np.zeros(2 * _FEATURES + 1)
    return QualityModel(params[:_FEATURES], params[_FEATURES:-1], params[-1])


def _build_training_examples(
    texts_df: DataFrame, labels_df: DataFrame, store: Materializer
) -> DataFrame:
    """Extract ``features`` for each distinct labelled text. Deduplicate by hash first so only one copy is shuffled."""

    def featurise(texts: pa.Array) -> pa.Array:
        return list_array(*_extract_features(texts))

    texts_df = texts_df.withColumn("text_hash", xxhash64("text"))
    labelled_keys = texts_df.drop("text").join(labels_df, "key")
    deduplicated_keys = store(
        labelled_keys.groupBy("text_hash", "label").agg(F.min("key").alias("key"))
    )
    candidates = prefilter_by_join_keys(texts_df, deduplicated_keys.select("key"))
    labelled = candidates.join(
        deduplicated_keys.hint("shuffle_hash"), ["key", "text_hash"]
    ).distinct()
    features = apply_text_kernel(featurise, "array<int>", "text").alias("features")
    examples = labelled.select(
        xxhash64("text_hash", "label").alias("draw"), "label", features
    )
    return store(examples.withColumn("size", size("features")))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    sample_rows: int = 10_000,
    sample_features: int = 4_000_000,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels``, joined by key. Model margins are log-odds of label 1.

    Log-count ratios are computed over all labelled documents. The linear model is fitted on a hash-based sample of at
    most ``sample_rows`` texts and ``sample_features`` total features. Duplicate texts count once per distinct label.
    Null keys and other label values are ignored. Unless both classes are present, the model scores every text with the
    smoothed proportion of label 1, which is 0.5 when there are no examples.
    """
    labels_df = labels.filter(col(label).cast("double").isin(0, 1))
    labels_df = labels_df.select(
        col(key).alias("key"), col(label).cast("int").alias("label")
    ).distinct()
    with scratch_workspace(docs.sparkSession, "examples") as store:
        examples = _build_training_examples(
            docs.select(col(key).alias("key"), col(text).alias("text")),
            labels_df,
            store,
        )
        return _fit_on_executor(
            _sample_examples(examples, sample_rows, sample_features),
            _count_features_by_class(examples),
            cost,
        )


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1 given the full text, and ``predicted``, 1 if ``score >= threshold``.

    Null or empty texts have no features, so their score depends only on the bias. No shuffle is required.
    """

    def predict_proba(texts: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(model.margins(*_extract_features(texts))))

    scored = docs.withColumn("score", apply_text_kernel(predict_proba, "double", text))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
