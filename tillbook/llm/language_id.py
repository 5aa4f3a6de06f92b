"""Hierarchical language identification: predict the family, then the language within it.

Each stage is a one-vs-one classifier of linear support vector machines (SVMs) over hashed character n-grams. An SVM
trained on a single pair, such as Spanish and Portuguese, can focus on the features that distinguish them, and the
second stage only evaluates the SVMs of the predicted family.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import sigmoid, split_batches_by_size
from tillbook.llm.documents import (
    configure_arrow_batch_size,
    to_utf8_bytes,
    with_struct_fields,
)
from tillbook.llm.sampling import sample_per_class

# ISO 639-1 codes by language family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ps", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "jv", "ms", "tl"),
}
OTHER_FAMILY = "other"
UNDETERMINED = "und"

FEATURE_BITS = 15
MAX_NGRAM_LENGTH = 4
CHUNK_BYTES = 1 << 20
EXCERPT_WORDS = (2, 4, 12)
SVM_COST = 2.0
SVM_EPOCHS = 8
# Sigmoid slope that maps a margin to a confidence: 0.5 at the decision boundary and 0.99 at a margin of 1.
CONFIDENCE_SLOPE = 4.6

_ASCII_NON_LETTERS_TO_SPACE = re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)))


@dataclass(frozen=True)
class LanguageModel:
    """Supported languages grouped by family, and the weights of the one-vs-one classifiers.

    ``tournaments`` holds one weight matrix per classifier, with a column per class pair. The family classifier comes
    first, followed by the language classifier for each family.
    """

    languages: list[list[str]]
    tournaments: list[np.ndarray]

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct column of ``lang_pred`` and ``score`` computed from the ``text`` column."""
        configure_arrow_batch_size(spark)
        languages = self.languages
        weights_bc = spark.sparkContext.broadcast(self.tournaments)

        def predict_one(text: bytes) -> tuple[str, float]:
            words = _words(text)
            if not words or not languages:
                return UNDETERMINED, 0.0
            features, values = _extract_ngram_features(words)
            family_idx, family_score = _predict_one_vs_one(
                values @ weights_bc.value[0][features], len(languages)
            )
            lang_idx, lang_score = _predict_one_vs_one(
                values @ weights_bc.value[1 + family_idx][features],
                len(languages[family_idx]),
            )
            return languages[family_idx][lang_idx], family_score * lang_score

        @F.arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            return pa.array([predict_one(text.as_py()) for text in texts], result_type)

        return predict(to_utf8_bytes("text"))


def fit_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = 1000,
    max_languages: int = 64,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit the model on a sample of ``text`` and ``lang``, training each SVM in a separate task.

    The sample has up to ``documents_per_language`` distinct texts for each of the ``max_languages`` most frequent
    languages. The language limit also bounds the model size, at 128 kB per pair. Languages missing from ``families``
    are grouped into one additional family. Rows with a null ``lang`` or no letters are ignored.
    """
    configure_arrow_batch_size(labelled_df.sparkSession)
    labelled_df = labelled_df.where(F.col("lang").isNotNull()).select(
        "lang", to_utf8_bytes("text").alias("text")
    )
    doc_counts = dict(
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages)
    )
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    languages_by_family = defaultdict(list)
    for language in sorted(doc_counts):
        languages_by_family[family_by_language.get(language, OTHER_FAMILY)].append(
            language
        )
    languages = list(languages_by_family.values())

    classifier_classes = [
        languages,
        *([[language] for language in family] for family in languages),
    ]
    classifier_pairs = [
        list(combinations(classes, 2)) for classes in classifier_classes
    ]
    weight_matrices = [
        np.zeros((1 << FEATURE_BITS, len(pairs)), np.float32)
        for pairs in classifier_pairs
    ]
    assignments = [
        (language, classifier_idx, pair_idx, sign)
        for classifier_idx, pairs in enumerate(classifier_pairs)
        for pair_idx, pair in enumerate(pairs)
        for sign, class_languages in zip((1, -1), pair)
        for language in class_languages
    ]
    if assignments:
        assignment_table = pa.table(
            dict(zip(("lang", "tournament", "pair", "sign"), zip(*assignments)))
        )
        weights_df = (
            sample_per_class(
                labelled_df, "lang", doc_counts, documents_per_language, by=["text"]
            )
            .mapInArrow(
                _generate_training_examples,
                "lang string, draw long, features array<int>, values array<float>",
            )
            .join(
                F.broadcast(labelled_df.sparkSession.createDataFrame(assignment_table)),
                "lang",
            )
            .groupBy("tournament", "pair")
            .applyInArrow(_train_svm, "tournament long, pair long, weights binary")
        )
        for classifier_idx, pair_idx, weights in weights_df.collect():
            weight_matrices[classifier_idx][:, pair_idx] = np.frombuffer(
                weights, np.float32
            )
    return LanguageModel(languages, weight_matrices)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on the full ``text``, without a shuffle.

    Text that is null, empty or has no letters is labelled ``und`` with score 0, as is all text if the model had no
    training data. Duplicate rows produce identical results. Vote ties are broken by the largest sum of margins, then
    by name order. Other columns pass through unless they share a name with an output column. Empty input produces an
    empty DataFrame.
    """
    return with_struct_fields(
        docs, model.prediction(docs.sparkSession), "lang_pred", "score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows that :func:`identify_languages` assigns to one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all languages in the model. Texts in an unknown language
    or split evenly between two languages usually score below ``min_score``.
    """
    allowed = (
        [language for family in model.languages for language in family]
        if languages is None
        else list(languages)
    )
    prediction = model.prediction(docs.sparkSession)
    return docs.where(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _words(text: bytes) -> list[bytes]:
    """Tokenize into lowercase words without ASCII digits or punctuation. Return ``[]`` if the text has no letters."""
    decoded = text.decode(errors="replace")
    if not any(map(str.isalpha, decoded)):
        return []
    return decoded.lower().encode().translate(_ASCII_NON_LETTERS_TO_SPACE).split()


def _extract_ngram_features(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the square roots of the hashed byte n-gram frequencies as a sparse unit vector (indices, values)."""
    padded_text = b" ".join([b"", *words, b"  "])
    windows = np.ndarray(
        len(padded_text) - MAX_NGRAM_LENGTH + 1, "<u4", padded_text, strides=(1,)
    )
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for start in range(0, len(windows), CHUNK_BYTES):
        chunk = windows[start : start + CHUNK_BYTES]
        ngrams = np.concatenate(
            [chunk & ((1 << 8 * n) - 1) for n in range(1, MAX_NGRAM_LENGTH + 1)]
        )
        np.add.at(counts, ngrams * np.uint32(0x9E3779B1) >> (32 - FEATURE_BITS), 1)
    features = np.flatnonzero(counts > 0)
    return features, np.sqrt(
        counts[features] / (MAX_NGRAM_LENGTH * len(windows)), dtype=np.float32
    )


def _generate_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield features for each full text plus a few short excerpts, since short texts are harder to classify."""
    schema = pa.schema(
        {
            "lang": pa.string(),
            "draw": pa.int64(),
            "features": pa.list_(pa.int32()),
            "values": pa.list_(pa.float32()),
        }
    )
    for batch in split_batches_by_size(batches, "text"):
        examples = []
        for row in batch.to_pylist():
            if words := _words(row["text"]):
                starts = np.random.default_rng(row["draw"]).integers(
                    len(words), size=len(EXCERPT_WORDS)
                )
                excerpts = [
                    words[start : start + length]
                    for start, length in zip(starts, EXCERPT_WORDS)
                ]
                for offset, example in enumerate([words, *excerpts]):
                    examples.append(
                        (
                            row["lang"],
                            row["draw"] + offset,
                            *_extract_ngram_features(example),
                        )
                    )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, example)) for example in examples], schema
        )


def _train_svm(examples: pa.Table) -> pa.Table:
    """Train a linear SVM with squared hinge loss using dual coordinate descent.

    See Hsieh, Chang, Lin, Keerthi and Sundararajan (2008).
    """
    labels = examples["sign"].to_pylist()
    features, values = (
        [row.values.to_numpy() for row in examples[name]]
        for name in ("features", "values")
    )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    diagonal = 0.5 / SVM_COST
    order = np.lexsort((labels, examples["draw"].to_numpy()))
    rng = np.random.default_rng(0)
    for _ in range(SVM_EPOCHS):
        for row in rng.permutation(order):
            gradient = (
                labels[row] * float(weights[features[row]] @ values[row])
                - 1
                + diagonal * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + diagonal)):
                duals[row] += step
                weights[features[row]] += step * labels[row] * values[row]
    return (
        examples.select(["tournament", "pair"])
        .slice(0, 1)
        .append_column("weights", [[weights.tobytes()]])
    )


def _predict_one_vs_one(margins: np.ndarray, n_classes: int) -> tuple[int, float]:
    """Return the index of the class with the most votes and a confidence based on its smallest pairwise margin."""
    if n_classes == 1:
        return 0, 1.0
    margins_by_class = [[] for _ in range(n_classes)]
    for (positive_class, negative_class), margin in zip(
        combinations(range(n_classes), 2), margins.tolist()
    ):
        margins_by_class[positive_class].append(margin)
        margins_by_class[negative_class].append(-margin)
    best_margins = max(
        margins_by_class, key=lambda row: (sum(margin > 0 for margin in row), sum(row))
    )
    return margins_by_class.index(best_margins), float(
        sigmoid(CONFIDENCE_SLOPE * min(best_margins))
    )
