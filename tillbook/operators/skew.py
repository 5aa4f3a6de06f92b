"""Detection of hot keys: keys with too many rows for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.staging import stage

# The session config for the row count above which a key is hot. Affects performance only.
HOT_KEY_SETTING = "spark.tillbook.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# The maximum number of hot keys returned. Any key left out holds less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# No cluster benefits from splitting a single key further than this.
MAX_SPLITS_PER_KEY = 65_536
SAMPLED_ROWS_PER_HOT_KEY = 50

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(
    key_counts: DataFrame, rows_per_split: int | None = None
) -> DataFrame:
    """Return the most frequent hot keys as the struct ``_hot_key``, each with its number of splits in ``_pieces``.

    :param key_counts: the key columns and the ``count`` of each key.
    """
    threshold = rows_per_split or _get_hot_key_threshold(key_counts)
    key_struct = F.struct(*(name for name in key_counts.columns if name != "count"))
    num_splits = F.least(F.ceil(F.col("count") / threshold), F.lit(MAX_SPLITS_PER_KEY))
    return (
        key_counts.where(F.col("count") > threshold)
        .orderBy(F.desc("count"), key_struct)
        .limit(MAX_HOT_KEYS)
        .select(key_struct.alias("_hot_key"), num_splits.alias("_pieces"))
    )


def estimate_key_counts(keys_df: DataFrame) -> DataFrame:
    """Estimate each key's ``count`` from a sample, which is enough to detect hot keys with only a small shuffle."""
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / _get_hot_key_threshold(keys_df))
    return (
        keys_df.sample(fraction, seed=0)
        .groupBy(*keys_df.columns)
        .agg((F.count("*") / fraction).alias("count"))
    )


def transform_by_group_size(
    df: DataFrame, groups: Sequence[str], *, small: Transform, hot: Transform
) -> DataFrame:
    """Stage ``df`` and count rows per group, then apply ``small`` to groups that fit one task and ``hot`` to the rest.

    Both transforms must produce the same result. Only ``small`` may move a whole group into one task.
    """
    df, group_hash = stage(df), F.xxhash64(*groups)
    hot_groups = (
        find_hot_keys(df.groupBy(group_hash.alias("group")).count())
        .select("_hot_key.group")
        .collect()
    )
    if not hot_groups:
        return small(df)
    is_hot = group_hash.isin([row.group for row in hot_groups])
    return small(df.where(~is_hot)).unionByName(hot(df.where(is_hot)))


def _get_hot_key_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
