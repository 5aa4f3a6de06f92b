"""URL classification with allow and block rules, falling back to gradient-boosted trees when no rule matches.

The trees use only features of the URL string, so they generalise from labelled URLs to sites that no rule
covers. Everything here runs in the JVM, and classification needs no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import lower_ascii
from tillbook.llm.sampling import sample_per_class
from tillbook.operators.staging import stage

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# The target-encoded suffix kinds, each mapped to its source column and extraction pattern.
SUFFIX_PATTERNS = {
    "top_level_domain": ("host", r"(?<![^.])[^.]*+\z"),
    "domain": ("host", r"(?<![^.])[^.]*+\.[^.]*+\z"),
    "extension": ("path", r"\.[^./]*+\z"),
}
# Pseudo-count that smooths each suffix's block rate towards the overall rate.
PRIOR_URL_COUNT = 20
# Encoding rarer suffixes would leak their labels into the features.
MIN_SUFFIX_URLS = 5
TRAINING_PARTITIONS = 4


class Rule(NamedTuple):
    """A verdict for the URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The overall block rate, each frequent suffix's block rate and frequency keyed by ``kind:suffix``, and the trees.

    ``trees`` is ``None`` unless the training data contained both verdicts. Every URL then scores the overall rate.
    """

    block_rate: float
    suffixes: Mapping[str, tuple[float, float]]
    trees: GBTClassificationModel | None


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://`` and is lower-cased (ASCII only). Block rules win ties on length. The
    rules are inlined into the query plan, which scales to a few hundred rules.
    """
    if unknown_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule must {ALLOW} or {BLOCK}, not {sorted(unknown_verdicts)}"
        )
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_conditions = [
        ((host == rule.host) | host.endswith(f".{rule.host}"))
        & path.startswith(rule.path)
        for rule in sorted_rules
    ]

    def select_first_match(values: list[str]) -> Column:
        return F.coalesce(
            *map(F.when, match_conditions, values), F.lit(None).cast("string")
        )

    names = [rule.name for rule in sorted_rules]
    verdicts = [rule.verdict for rule in sorted_rules]
    return _with_host_and_path(pages).withColumns(
        {"rule": select_first_match(names), "verdict": select_first_match(verdicts)}
    )


def fit_url_model(
    labelled_urls: DataFrame,
    urls_per_verdict: int = 10_000,
    n_trees: int = 12,
    max_depth: int = 4,
    max_suffixes: int = 500,
) -> UrlModel:
    """Fit a model on the ``url`` and ``verdict`` of at most ``urls_per_verdict`` distinct URLs per verdict.

    Sampled URLs are weighted to represent all rows with their verdict. Rows with a null URL or an unknown verdict are
    ignored. Suffix statistics are computed over all labelled rows and kept for the ``max_suffixes`` most frequent.
    """
    valid_rows = labelled_urls.where(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    urls = stage(
        valid_rows.select("url", (F.col("verdict") == BLOCK).cast("int").alias("label"))
    )
    class_counts = dict(urls.groupBy("label").count().collect())
    total = sum(class_counts.values())
    block_rate = class_counts.get(1, 0) / max(total, 1)
    if len(class_counts) < 2:
        return UrlModel(block_rate, {}, None)
    frequent_suffixes = (
        _with_host_and_path(urls)
        .select(F.explode(F.array(*_suffix_columns())).alias("suffix"), "label")
        .groupBy("suffix")
        .agg(F.count("*").alias("count"), F.sum("label"))
        .where(F.col("count") >= MIN_SUFFIX_URLS)
        .orderBy(F.desc("count"), "suffix")
    )
    suffix_stats = {
        suffix: (
            (blocked_count + PRIOR_URL_COUNT * block_rate) / (count + PRIOR_URL_COUNT),
            count / total,
        )
        for suffix, count, blocked_count in frequent_suffixes.take(max_suffixes)
    }
    sample_weight = F.lit(
        [max(1.0, class_counts[label] / urls_per_verdict) for label in (0, 1)]
    )[F.col("label")]
    # GBT split candidates depend on partitioning, so fix the partitions and row order for reproducibility.
    examples = (
        _with_host_and_path(
            sample_per_class(urls, "label", class_counts, urls_per_verdict, by=["url"])
        )
        .repartition(TRAINING_PARTITIONS, "draw")
        .sortWithinPartitions("draw", "label")
        .select(
            _build_feature_vector(block_rate, suffix_stats).alias("features"),
            "label",
            sample_weight.alias("weight"),
        )
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, weightCol="weight", seed=0
    )
    return UrlModel(
        block_rate,
        suffix_stats,
        classifier.fit(stage(examples).coalesce(TRAINING_PARTITIONS)),
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Apply :func:`match_rules`, add the model's ``block_score``, and block unmatched URLs at or above ``threshold``.

    A URL that is null or lacks ``://`` has an empty host and path, matches no rule and falls back to the model, which
    treats null as an empty string. Long URLs are not truncated, and duplicate rows get equal results. Other columns are
    preserved unless their name collides with an output column. Empty input gives empty output.
    """
    features = _build_feature_vector(model.block_rate, model.suffixes)
    df = match_rules(pages, rules).select(
        F.struct("*").alias("page"), features.alias("features")
    )
    score = F.lit(model.block_rate)
    if model.trees is not None:
        df = model.trees.transform(df)
        score = vector_to_array("probability")[1]
    verdict = F.coalesce(
        "page.verdict", F.when(score >= threshold, BLOCK).otherwise(ALLOW)
    )
    classified_page = (
        F.col("page").withField("verdict", verdict).withField("block_score", score)
    )
    return df.select(classified_page.alias("page")).select("page.*")


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over the ``url``, ``host`` and ``path`` columns. They need no training."""
    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit("[^.]+")),
        "path_depth": F.regexp_count(path, F.lit("[^/]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]"))
        / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
        "query_length": F.length(query),
    }


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": lower_ascii(host), "path": path})


def _suffix_columns() -> list[Column]:
    return [
        F.concat(F.lit(f"{kind}:"), F.regexp_extract(*col_and_pattern, 0))
        for kind, col_and_pattern in SUFFIX_PATTERNS.items()
    ]


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy in bits per character, using run lengths in the sorted text as character counts."""
    runs = F.regexp_extract_all(
        F.array_join(F.sort_array(F.split(text, "")), ""), F.lit(r"(?s)(.)\1*+"), 0
    )
    weighted_log_sum = F.aggregate(
        runs, F.lit(0.0), lambda acc, run: acc + F.length(run) * F.log2(F.length(run))
    )
    length = F.greatest(F.length(text), F.lit(1))
    return F.log2(length) - weighted_log_sum / length


def _build_feature_vector(
    block_rate: float, suffix_stats: Mapping[str, tuple[float, float]]
) -> Column:
    default_stats = F.lit([block_rate, 0.0])
    stats_map = F.create_map(
        F.lit(""),
        default_stats,
        *chain(*((F.lit(key), F.lit([*stats])) for key, stats in suffix_stats.items())),
    )
    suffix_features = [
        F.coalesce(F.try_element_at(stats_map, suffix), default_stats)
        for suffix in _suffix_columns()
    ]
    return array_to_vector(
        F.concat(F.array(*lexical_features().values()), *suffix_features)
    )
