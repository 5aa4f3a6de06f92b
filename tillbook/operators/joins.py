"""Skew-tolerant joins that broadcast only tables whose size is measured or bounded to be small."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.compact import repartition_compactly
from tillbook.operators.ranking import DedupSpec, first_per_group
from tillbook.operators.skew import Transform, estimate_key_counts, find_hot_keys
from tillbook.operators.staging import stage
from tillbook.schema import quoted

# The column on a deduplicated row that holds the number of distinct variants in its group.
VARIANT_COUNT_COLUMN = "_variants"


def size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on its source files. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return size_in_bytes(df) <= broadcast_threshold(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    key_counts: DataFrame | None = None,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be arbitrarily skewed, to a lookup table of any size.

    ``lookup_df`` is broadcast if it fits the broadcast threshold. Otherwise each hot key is salted in proportion
    to its row count, and only the lookup rows for those keys are replicated, once per salt. Null keys never
    match, but are salted like any other key.

    :param how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    :param spread_by: columns that vary among rows with the same key. The salt is their hash rather than a
        random number, so partitioning is deterministic across task retries.
    :param key_counts: the keys and their approximate ``count`` in ``df``, if cheaper to obtain than counting.
    :param rows_per_salt: a lower hot key threshold, for joins with high fan-out.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    hot_keys = find_hot_keys(
        df.groupBy(*keys).count() if key_counts is None else key_counts, rows_per_salt
    )
    df, lookup_df = _salt_hot_keys(df, lookup_df, keys, hot_keys, spread_by, "_salt")
    return df.join(lookup_df, [*keys, "_salt"], how).drop("_salt")


def deduplicate_with_lookup(
    df: DataFrame, spec: DedupSpec, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Deduplicate ``df`` according to ``spec`` and left-join it to ``lookup_df``, which has one row per key.

    ``lookup_df`` is broadcast if it fits the broadcast threshold. Otherwise deduplication and the join share one
    shuffle on the join key, which must be in ``spec.groups``. Rows with a hot key are partitioned by a hash of their
    group instead, and the bounded set of lookup rows for those keys is broadcast. A hot group would still land in one
    task, so if sampling finds one, deduplication runs first with its map-side reduction and the join shuffles again.
    """
    if fits_broadcast(lookup_df):
        return first_per_group(df, *spec).join(F.broadcast(lookup_df), key, "left")
    group_counts, key_counts = _estimate_group_and_key_counts(df, spec, key)
    if not find_hot_keys(group_counts).isEmpty():
        deduplicated = first_per_group(df, *spec)
        return lookup_join(
            deduplicated, lookup_df, [key], spread_by=spec.groups, key_counts=key_counts
        )

    def deduplicate(keyed_df: DataFrame) -> DataFrame:
        return first_per_group(
            keyed_df.repartition("_place"), [*spec.groups, "_place"], spec.order
        )

    return _deduplicate_and_join_copartitioned(
        df, spec, lookup_df, key, key_counts, deduplicate
    )


def deduplicate_and_count_with_lookup(
    df: DataFrame, spec: DedupSpec, lookup_df: DataFrame, key: str, variant: Column
) -> DataFrame:
    """Like :func:`deduplicate_with_lookup`, adding each group's distinct ``variant`` count as ``VARIANT_COUNT_COLUMN``.

    Deduplication, counting and the join share one compact shuffle of whole rows. Hot groups found by sampling are
    deduplicated and counted beforehand, without moving a whole group into one task.
    """
    group_counts, key_counts = _estimate_group_and_key_counts(df, spec, key)
    # Partitioning by _place first lets the join reuse the window's sort order.
    rank_window = Window.partitionBy("_place", *spec.groups).orderBy(*spec.order)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "_rank": F.row_number().over(rank_window),
        VARIANT_COUNT_COLUMN: F.coalesce(
            VARIANT_COUNT_COLUMN, F.size(F.collect_set(variant).over(group_window))
        ),
    }

    def deduplicate(keyed_df: DataFrame) -> DataFrame:
        return (
            repartition_compactly(keyed_df, "_place")
            .withColumns(window_columns)
            .where("_rank = 1")
        )

    partially_deduplicated = _deduplicate_hot_groups(df, spec, variant, group_counts)
    return _deduplicate_and_join_copartitioned(
        partially_deduplicated, spec, lookup_df, key, key_counts, deduplicate
    )


def _estimate_group_and_key_counts(
    df: DataFrame, spec: DedupSpec, key: str
) -> tuple[DataFrame, DataFrame]:
    group_counts = stage(
        estimate_key_counts(df.select(key, F.xxhash64(*spec.groups).alias("group")))
    )
    return group_counts, group_counts.groupBy(key).agg(F.sum("count").alias("count"))


def _deduplicate_hot_groups(
    df: DataFrame, spec: DedupSpec, variant: Column, group_counts: DataFrame
) -> DataFrame:
    """Deduplicate hot groups and set their ``VARIANT_COUNT_COLUMN``. Other rows pass through with a null count."""
    with_null_count = df.withColumn(VARIANT_COUNT_COLUMN, F.lit(None).cast("bigint"))
    hot_groups = find_hot_keys(group_counts).select("_hot_key.group").collect()
    if not hot_groups:
        return with_null_count
    is_hot = F.xxhash64(*spec.groups).isin([row.group for row in hot_groups])
    counts = (
        df.where(is_hot)
        .groupBy(*spec.groups)
        .agg(F.count_distinct(variant).alias(VARIANT_COUNT_COLUMN))
    )
    deduplicated = first_per_group(df.where(is_hot), *spec)
    return with_null_count.where(~is_hot).unionByName(
        null_safe_join(deduplicated, F.broadcast(counts), spec.groups, "inner")
    )


def _deduplicate_and_join_copartitioned(
    df: DataFrame,
    spec: DedupSpec,
    lookup_df: DataFrame,
    key: str,
    key_counts: DataFrame,
    deduplicate: Transform,
) -> DataFrame:
    """Add a ``_place`` column, which ``deduplicate`` must partition by, and join its output without reshuffling it."""
    hot_keys = F.broadcast(find_hot_keys(key_counts))
    matches_hot_key = F.struct(key) == F.col("_hot_key")
    value_columns = [column for column in lookup_df.columns if column != key]

    def when_hot(hot_value: Column, default_column: str) -> Column:
        return F.when(F.col("_hot_key").isNotNull(), hot_value).otherwise(
            F.col(default_column)
        )

    salt = F.hash(*spec.groups).cast(df.schema[key].dataType)
    keyed_df = df.join(hot_keys, matches_hot_key, "left").withColumn(
        "_place", when_hot(salt, key)
    )
    hot_lookup_df = lookup_df.join(
        hot_keys, matches_hot_key, "left_semi"
    ).withColumnsRenamed({name: f"_hot{name}" for name in value_columns})
    return (
        deduplicate(keyed_df)
        .join(lookup_df.withColumnRenamed(key, "_place"), "_place", "left")
        .join(F.broadcast(hot_lookup_df), key, "left")
        .select(
            *map(quoted, df.columns),
            *(
                when_hot(F.col(f"_hot{name}"), name).alias(name)
                for name in value_columns
            ),
        )
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    left_id: Sequence[str],
    right_id: Sequence[str],
) -> DataFrame:
    """Inner-join two DataFrames whose join keys may be arbitrarily skewed on either or both sides.

    Hot keys are identified by output row count, regardless of input size in bytes. Each hot key is salted on both
    sides by the hash of that side's id columns, forming a grid whose cells are distributed across all tasks.
    """
    keys = list(keys)
    left_counts = left.groupBy(*keys).agg(F.count("*").alias("_left"))
    right_candidates = (
        filter_by_keys(right, left, keys) if fits_broadcast(left) else right
    )
    counts = left_counts.join(
        right_candidates.groupBy(*keys).agg(F.count("*").alias("_right")), keys
    )
    hot_keys = stage(
        find_hot_keys(
            counts.withColumn("count", F.col("_left").cast("double") * F.col("_right"))
        )
    )
    if hot_keys.isEmpty():
        return left.join(right, keys)
    key_struct = F.struct(
        *(F.col("_hot_key")[name].alias(name) for name in keys)
    ).alias("_hot_key")
    num_left_salts = F.least(
        "_pieces", F.expr("ceil(sqrt(_pieces * _hot_key._left / _hot_key._right))")
    )
    num_right_salts = F.ceil(F.col("_pieces") / num_left_salts)
    left_hot_keys, right_hot_keys = (
        hot_keys.select(key_struct, num_salts.alias("_pieces"))
        for num_salts in (num_left_salts, num_right_salts)
    )
    left, right = _salt_hot_keys(
        left, right, keys, left_hot_keys, left_id, "_left_salt"
    )
    right, left = _salt_hot_keys(
        right, left, keys, right_hot_keys, right_id, "_right_salt"
    )
    # An explicit partition count stops adaptive query execution from coalescing partitions that are small in bytes.
    salted_keys = [*keys, "_left_salt", "_right_salt"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = left.repartition(num_partitions, *salted_keys).join(
        right.repartition(num_partitions, *salted_keys).hint("merge"), salted_keys
    )
    return joined.drop("_left_salt", "_right_salt")


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    spread_by: Sequence[str],
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot key row in ``skewed_df``, and replicate those in ``other_df`` once per salt."""
    num_salts = F.coalesce(F.col("_pieces"), F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_keys), F.struct(*keys) == F.col("_hot_key"), "left"
        )
        return joined.withColumn(salt_column, salt).drop("_hot_key", "_pieces")

    hashed_salt = F.pmod(F.xxhash64(*spread_by), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return with_salt(skewed_df, hashed_salt), with_salt(other_df, all_salts)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep exactly the rows whose keys are in ``keys_df``, or exclude them with ``left_anti``. Matching is null-safe.

    The keys are broadcast if they fit the broadcast threshold, which avoids shuffling ``df``.
    """
    keys_df = keys_df.select(*keys)
    return null_safe_join(
        df, F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df, keys, how
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality. The result keeps the key columns from ``left``."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
