"""Running totals, previous/next values and as-of joins over ordered groups of any size.

A plain window processes a whole group in one task, so it is used only for groups whose row count is small. Hot
groups are range-partitioned evenly, so that each spans as many partitions as it needs. The window runs within each
partition, and a one-row partial aggregate per group and partition is carried over to the other partitions of the
same group.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.joins import null_safe_join
from tillbook.operators.skew import transform_by_group_size
from tillbook.operators.staging import stage


class WindowMeasure(NamedTuple):
    """A window aggregate of the SQL expression ``value`` that can be computed per partition and then merged."""

    value: str
    frame: Callable[[WindowSpec, Sequence[str]], WindowSpec]
    aggregate: Callable[[Column], Column]
    summarize_piece: Callable[[Column, Column], Column]
    add_other_pieces: Callable[[Column, Column], Column]
    without_rows: int | None = None


WindowMeasures = Mapping[str, WindowMeasure]


def _preceding_rows_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _following_rows_window(group: WindowSpec, order: Sequence[str]) -> WindowSpec:
    # Spark evaluates a growing frame in linear time but a shrinking one in quadratic time, so reverse the sort order.
    return group.orderBy(*map(F.desc, order)).rowsBetween(Window.unboundedPreceding, -1)


def _nearest(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def sum_before(expression: str) -> WindowMeasure:
    """Return a measure that sums over the preceding rows in the group; 0 for the first row."""
    return WindowMeasure(
        expression,
        _preceding_rows_window,
        F.sum,
        summarize_piece=lambda value, sort_key: F.sum(value),
        add_other_pieces=lambda local_sum, carry: local_sum + F.zeroifnull(carry),
        without_rows=0,
    )


def count_before() -> WindowMeasure:
    """Return a measure that counts the preceding rows in the group."""
    return sum_before("1")


def group_total(expression: str) -> WindowMeasure:
    """Return a measure that sums over all rows in the group."""
    return WindowMeasure(
        expression,
        lambda group, order: group.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
        F.sum,
        summarize_piece=lambda value, sort_key: F.sum(value),
        add_other_pieces=lambda local_sum, total: F.coalesce(total, local_sum),
    )


def last_before(expression: str) -> WindowMeasure:
    """Return a measure for the previous non-null value in the group."""
    return WindowMeasure(
        expression,
        _preceding_rows_window,
        _nearest,
        summarize_piece=lambda value, sort_key: F.max_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        add_other_pieces=F.coalesce,
    )


def first_after(expression: str) -> WindowMeasure:
    """Return a measure for the next non-null value in the group."""
    return WindowMeasure(
        expression,
        _following_rows_window,
        _nearest,
        summarize_piece=lambda value, sort_key: F.min_by(
            value, F.when(value.isNotNull(), sort_key)
        ),
        add_other_pieces=F.coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    /,
    groups: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed over each group in ascending ``order``.

    If ``groups`` is empty, the whole table is one group. ``order`` must be unique within a group, so that the
    result is deterministic and a group can be split between any two rows.
    """
    if not groups:
        return _scan_range_partitions(
            rows.withColumn("_all", F.lit(0)), ["_all"], order, measures
        ).drop("_all")
    return transform_by_group_size(
        rows,
        groups,
        small=lambda df: _scan_whole_groups(df, groups, order, measures),
        hot=lambda df: _scan_range_partitions(df, groups, order, measures),
    )


def _scan_whole_groups(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    measures: WindowMeasures,
) -> DataFrame:
    window = Window.partitionBy(*groups)
    return rows.withColumns(
        {
            name: F.coalesce(
                m.aggregate(F.expr(m.value)).over(m.frame(window, order)),
                F.lit(m.without_rows),
            )
            for name, m in measures.items()
        }
    )


def _scan_range_partitions(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    measures: WindowMeasures,
) -> DataFrame:
    # Range boundaries are sampled. Staging pins them so that partial aggregates and rows use the same partition ids.
    partitioned = stage(
        rows.repartitionByRange(*groups, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    local_results = _scan_whole_groups(
        partitioned, [*groups, "_slice"], order, measures
    )
    carries = F.broadcast(
        _compute_partition_carries(partitioned, groups, order, measures)
    )
    return (
        null_safe_join(local_results, carries, [*groups, "_slice"], "left")
        .withColumns(
            {
                name: m.add_other_pieces(F.col(name), F.col("_carried")[name])
                for name, m in measures.items()
            }
        )
        .drop("_slice", "_carried")
    )


def _compute_partition_carries(
    partitioned: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    measures: WindowMeasures,
) -> DataFrame:
    """Compute the carry-over values for each partition of a group that spans multiple partitions.

    Only the first and last group in a partition can cross a boundary, so there are at most two rows per partition.
    """
    sort_key = F.struct(*order)
    partial_aggregates = partitioned.groupBy(*groups, "_slice").agg(
        *(
            m.summarize_piece(F.expr(m.value), sort_key).alias(name)
            for name, m in measures.items()
        )
    )
    window = Window.partitionBy(*groups)
    carries = (
        m.aggregate(F.col(name)).over(m.frame(window, ["_slice"])).alias(name)
        for name, m in measures.items()
    )
    return (
        partial_aggregates.withColumns(
            {"_carried": F.struct(*carries), "_pieces": F.count("*").over(window)}
        )
        .where(F.col("_pieces") > 1)
        .select(*groups, "_slice", "_carried")
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    *,
    row_time: str,
    event_time: str,
    row_order: Sequence[str],
    event_order: Sequence[str],
    direction: Literal["backward", "forward"],
    into: str,
) -> DataFrame:
    """Add the nearest event with matching keys to each row as the struct column ``into``, or null if there is none.

    ``backward`` takes the last event at or before the row's time and ``forward`` the first at or after it.
    Both inputs are unioned into one timeline, so the work is linear: each row is paired with at most one event.

    :param row_order: integer tie-breaker columns for rows with the same time, so they can be split across partitions.
    :param event_order: integer tie-breaker columns for events with the same time.
    """

    def build_sort_columns(
        time_column: str, priority: int, order: Sequence[str]
    ) -> list[Column]:
        return [
            F.col(time_column).alias("_time"),
            F.array(F.lit(priority), *order).cast("array<bigint>").alias("_turn"),
        ]

    event_priority, nearest_measure = {
        "backward": (-1, last_before),
        "forward": (1, first_after),
    }[direction]
    event_struct = F.struct(
        *(name for name in events.columns if name not in keys)
    ).alias("_event")
    valid_events = events.dropna(subset=[*keys, event_time])
    timeline = rows.select(
        "*", *build_sort_columns(row_time, 0, row_order)
    ).unionByName(
        valid_events.select(
            *keys,
            event_struct,
            *build_sort_columns(event_time, event_priority, event_order),
        ),
        allowMissingColumns=True,
    )
    with_nearest = with_window_measures(
        timeline, keys, ["_time", "_turn"], _nearest=nearest_measure("_event")
    )
    matched_event = F.when(F.col("_time").isNotNull(), F.col("_nearest"))
    return with_nearest.where(F.col("_event").isNull()).select(
        *rows.columns, matched_event.alias(into)
    )
