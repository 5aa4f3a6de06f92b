"""Streaming monitors for the raw feeds: data quality metrics and cross-feed matching of sale lines."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.cleaning.fact import validity_rules
from tillbook.cleaning.steps import normalize_dates
from tillbook.functions.dates import start_of_day
from tillbook.functions.labels import is_successful
from tillbook.operators.joins import many_to_many_join
from tillbook.storage.table_store import Update, collect_partitions
from tillbook.streaming.sinks import start_stream_to_store

MONITOR_TABLE = "feed_faults"
MATCHES_TABLE = "cross_feed_matches"
_LINES_TABLE = "seen_lines"

MATCH_WINDOW = timedelta(hours=168)

_LINE_KEY_COLUMNS = ("transaction_id", "product_id")
_REPORT_COLUMNS = ("row_no", "loaded_at", "successful")

_FAULT_BY_RULE = {
    "failed_payment": "not_successful",
    "invalid_date": "bad_dates",
    "missing_price": "no_price",
    "invalid_quantity": "bad_quantities",
}


def monitor_quality(
    sales: DataFrame, folder: str, window_days: int = 7, every: str | None = None
) -> StreamingQuery:
    """Maintain ``MONITOR_TABLE`` with each source's validation failure counts over load-date windows that slide daily.

    State is one row per source and day. Windows are rolled up from these daily counts, so each input row is aggregated
    once rather than once per window, and late data is never dropped.
    """
    failure_counts = (
        F.count_if(~is_valid).alias(_FAULT_BY_RULE[rule])
        for rule, is_valid in validity_rules().items()
    )
    daily_counts_df = (
        normalize_dates(sales)
        .groupBy("source", F.col("loaded_at").cast("date").alias("load_day"))
        .agg(F.count("*").alias("row_count"), *failure_counts)
    )

    def write_window_counts(
        update: Update, _batch_id: int, all_days_df: DataFrame
    ) -> None:
        window_start = F.explode(
            F.sequence(F.date_sub("load_day", window_days - 1), "load_day")
        )
        sums = (
            F.sum(name).alias(name) for name in ("row_count", *_FAULT_BY_RULE.values())
        )
        windows_df = (
            all_days_df.withColumn("window_start", window_start)
            .groupBy("source", "window_start")
            .agg(*sums)
        )
        update.replace(MONITOR_TABLE, windows_df)

    return start_stream_to_store(
        daily_counts_df, folder, write_window_counts, every, output_mode="complete"
    )


def match_across_feeds(
    sales: DataFrame,
    first: str,
    second: str,
    folder: str,
    within: timedelta = MATCH_WINDOW,
    every: str | None = None,
) -> StreamingQuery:
    """Match rows from two sources on transaction and product, and append each pair to ``MATCHES_TABLE``.

    A stream-stream join would need either a watermark, which drops late rows, or unbounded state for both feeds.
    Instead, sale lines are stored in a history table partitioned by load-time bucket. Each micro-batch reads only the
    buckets that overlap its rows' match windows, however old those buckets are.
    """
    lines_df = (
        sales.where(F.col("source").isin(first, second))
        .dropna(subset=_LINE_KEY_COLUMNS)
        .withColumns(
            {
                "in_first": F.col("source") == first,
                "successful": is_successful(F.col("payment_status")),
            }
        )
        .select(*_LINE_KEY_COLUMNS, "in_first", *_REPORT_COLUMNS)
    )
    loaded_at = F.col("loaded_at")
    max_delay = F.lit(within)
    time_bucket = _compute_time_bucket(loaded_at, within)
    candidate_buckets = F.sequence(
        _compute_time_bucket(loaded_at - max_delay, within),
        _compute_time_bucket(loaded_at + max_delay, within),
    )

    def match_batch(update: Update, batch_id: int, batch_df: DataFrame) -> None:
        new_lines_df = update.append(
            _LINES_TABLE, batch_df.withColumn("batch_no", F.lit(batch_id)), time_bucket
        )
        probe_df = new_lines_df.select(
            *_LINE_KEY_COLUMNS,
            (~F.col("in_first")).alias("in_first"),
            F.explode(candidate_buckets).alias("period"),
            F.struct(*_REPORT_COLUMNS).alias("arrival"),
        )
        history_df = update.read(
            _LINES_TABLE, collect_partitions(probe_df, F.col("period"))
        ).withColumn("period", time_bucket)
        join_keys = [*_LINE_KEY_COLUMNS, "in_first", "period"]
        pairs_df = many_to_many_join(
            probe_df, history_df, join_keys, left_id=["arrival"], right_id=["row_no"]
        )
        # Rows in the same batch match in both directions; keep only the pair whose probe row is from the second feed.
        new_pairs_df = pairs_df.where(
            F.col("in_first") | (F.col("batch_no") < batch_id)
        )
        update.accumulate(MATCHES_TABLE, _build_match_report(new_pairs_df, max_delay))

    return start_stream_to_store(lines_df, folder, match_batch, every)


def _compute_time_bucket(timestamp: Column, within: timedelta) -> Column:
    """Return the timestamp's bucket index. Buckets are ``2 * within`` wide, so a row's matches span at most two."""
    epoch_seconds = (timestamp - start_of_day(date(1970, 1, 1))).cast("bigint")
    return F.floor(epoch_seconds / (2 * within.total_seconds()))


def _build_match_report(pairs_df: DataFrame, max_delay: Column) -> DataFrame:
    history_row = F.struct(*_REPORT_COLUMNS)
    probe_row = F.col("arrival")
    first_row = F.when(F.col("in_first"), history_row).otherwise(probe_row)
    second_row = F.when(F.col("in_first"), probe_row).otherwise(history_row)
    delay = second_row["loaded_at"] - first_row["loaded_at"]
    return pairs_df.where(F.abs(delay) <= max_delay).select(
        first_row["row_no"].alias("row_no_1"),
        second_row["row_no"].alias("row_no_2"),
        "transaction_id",
        "product_id",
        delay.cast("bigint").alias("delay_seconds"),
        (first_row["successful"] != second_row["successful"]).alias("status_conflict"),
    )
