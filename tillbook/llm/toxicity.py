"""Toxicity scoring with logistic regression on hashed words, stems, bigrams and skip-grams.

Training uses FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013). Learning rates are
per feature, so a rare slur is learned as quickly as a common word, and the L1 penalty keeps the weights of
uninformative features at exactly zero. Only the non-zero weights are broadcast.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import splitmix64, sigmoid
from tillbook.llm.documents import (
    join_key_table,
    configure_arrow_batch_size,
    to_utf8_bytes,
)
from tillbook.llm.sampling import sample_per_class
from tillbook.operators.ranking import first_per_group
from tillbook.operators.staging import stage

# Words and stems hash to indices below PAIR_FEATURE_OFFSET; word pairs hash to an equally sized range starting there.
FEATURE_BITS = 22
PAIR_FEATURE_OFFSET = 1 << FEATURE_BITS
INTERCEPT_INDEX = 2 * PAIR_FEATURE_OFFSET
# Prefix length used for stemming, so that rare inflections of an insult share a feature.
STEM_LENGTH = 5
# Distances between the words of a pair: bigrams, and skip-grams over one and two words.
PAIR_GAPS = (1, 2, 3)
# A text has many more distinct pairs than words, and most are noise, so pairs get a lower feature value than words (1).
PAIR_VALUE = 0.25
# The intercept gets a higher feature value, so that it absorbs the base rate before the most common words do.
INTERCEPT_VALUE = 3.0

_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. A feature's learning rate is ``alpha / (beta + the norm of its gradients)``.

    Training makes at least one full pass over the examples, then cycles through them until it reaches ``steps`` updates.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.01
    steps: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the indices of the features with non-zero weight, and each one's contribution to the log-odds."""

    features: np.ndarray
    weights: np.ndarray


def extract_hashed_features(text: bytes) -> np.ndarray:
    """Return feature indices for the lower-cased words, stems, word pairs and intercept, including duplicates."""
    tokens = _WORD.findall(text.decode(errors="replace").lower())
    stems = {
        f"{word[:STEM_LENGTH]}-" for word in set(tokens) if len(word) >= STEM_LENGTH
    }
    word_hashes, stem_hashes = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)
        for terms in (tokens, stems)
    )
    pair_hashes = np.concatenate(
        [
            word_hashes[:-gap] * np.uint64(3 if gap == 1 else 5) + word_hashes[gap:]
            for gap in PAIR_GAPS
        ]
    )
    shift = 64 - FEATURE_BITS
    features = [
        word_hashes >> shift,
        stem_hashes >> shift,
        (splitmix64(pair_hashes) >> shift) + PAIR_FEATURE_OFFSET,
        np.uint64([INTERCEPT_INDEX]),
    ]
    return np.concatenate(features).astype(np.int32)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 12_000,
    max_sample_bytes: int = 400 << 20,
    learner: FtrlParams = FtrlParams(),
) -> ToxicityModel:
    """Fit a toxicity model on the full text of at most ``documents_per_class`` documents from each class.

    Training runs in a single task, in random order. It stops loading examples once their features reach ``max_sample_bytes``.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1); rows with a null or any other value are ignored.
    Each sampled document is weighted by the inverse sampling rate of its class. If several texts share a labelled id,
    only one is used. With no labelled text, the model scores everything 0.
    """
    configure_arrow_batch_size(docs.sparkSession)
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    class_counts = dict(labels.groupBy("toxic").count().collect())
    class_weights = {
        label: max(1.0, count / documents_per_class)
        for label, count in class_counts.items()
    }
    untrained_model = ToxicityModel(
        np.array([INTERCEPT_INDEX]), np.array([-np.inf], np.float32)
    )
    if not class_counts:
        return untrained_model

    @F.arrow_udf("array<int>")
    def extract_distinct_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            (np.unique(extract_hashed_features(text.as_py())) for text in texts),
            pa.list_(pa.int32()),
        )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if examples := list(_iter_examples_within_budget(batches, max_sample_bytes)):
            yield pa.record_batch(vars(_train_ftrl(examples, class_weights, learner)))

    sample = stage(
        sample_per_class(
            labels, "toxic", class_counts, documents_per_class, by=["doc_id"]
        )
    )
    texts = join_key_table(
        docs.select("doc_id", to_utf8_bytes("text").alias("text")),
        sample,
        "doc_id",
        "inner",
    )
    model_table = (
        first_per_group(texts, ["doc_id", "toxic"], [F.xxhash64("text")])
        .select("draw", "toxic", extract_distinct_features("text").alias("features"))
        .repartition(1)
        # The larger class has lower `draw` values, so rehash them to interleave the classes.
        .sortWithinPartitions(F.xxhash64("draw", "toxic"))
        .mapInArrow(train, "features long, weights float")
        .toArrow()
    )
    return (
        ToxicityModel(
            model_table["features"].to_numpy(), model_table["weights"].to_numpy()
        )
        if len(model_table)
        else untrained_model
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for the full ``text``, and ``predicted``: 1 if ``score >= threshold``, otherwise 0.

    Null or empty text is scored on the intercept alone. Features are binary, so a long text does not dilute an
    insult. Duplicate rows get equal scores. Other columns are preserved unless their name collides with an output
    column. Empty input gives empty output. No shuffle is required.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(INTERCEPT_INDEX + 1, np.float32)
        weights.put(*broadcast_model.value)
        log_odds = np.zeros(len(texts))
        for i, text in enumerate(texts):
            features = extract_hashed_features(text.as_py())
            log_odds[i] = weights[np.unique(features[weights[features] != 0])].sum(
                dtype=np.float64
            )
        return pa.array(sigmoid(log_odds))

    scored = docs.withColumn("score", score(to_utf8_bytes("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _iter_examples_within_budget(
    batches: Iterator[pa.RecordBatch], budget_bytes: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for label, features in zip(batch["toxic"].to_pylist(), batch["features"]):
            if budget_bytes > 0:
                budget_bytes -= features.values.nbytes
                yield label, features.values.to_numpy()


def _feature_values(features: np.ndarray) -> np.ndarray:
    return np.array([1.0, PAIR_VALUE, INTERCEPT_VALUE], np.float32)[
        features >> FEATURE_BITS
    ]


def _train_ftrl(
    examples: Sequence[tuple[int, np.ndarray]],
    class_weights: Mapping[int, float],
    params: FtrlParams,
) -> ToxicityModel:
    """Run FTRL-proximal. Per feature, ``z`` sums gradients and proximal terms, and ``norm`` is the gradients' L2 norm."""
    z_sums, grad_norms = np.zeros((2, INTERCEPT_INDEX + 1), np.float32)

    def compute_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (z.clip(-params.l1, params.l1) - z) / (
            (params.beta + norm) / params.alpha + params.l2
        )

    mean_sample_weight = sum(class_weights[label] for label, _ in examples) / len(
        examples
    )
    for step in range(max(params.steps, len(examples))):
        label, features = examples[step % len(examples)]
        values, z, norm = (
            _feature_values(features),
            z_sums[features],
            grad_norms[features],
        )
        weights = compute_weights(z, norm)
        gradient = (
            (float(sigmoid(weights @ values)) - label)
            * class_weights[label]
            / mean_sample_weight
            * values
        )
        new_norm = np.sqrt(norm * norm + gradient * gradient)
        z_sums[features], grad_norms[features] = (
            z + gradient - (new_norm - norm) / params.alpha * weights,
            new_norm,
        )
    active_features = np.union1d(
        np.flatnonzero(np.abs(z_sums) > params.l1), [INTERCEPT_INDEX]
    )
    return ToxicityModel(
        active_features,
        compute_weights(z_sums[active_features], grad_norms[active_features])
        * _feature_values(active_features),
    )
