"""Tests that each model meets an accuracy threshold on holdout data without data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, run_sql_definition, collect_rows
from tests.support.tables import sale, write_data_dir
from tillbook.catalog import get_area_queries
from tillbook.cleaning.dedup import dedup_by_status
from tillbook.cleaning.fact import read_fact
from tillbook.functions.dates import start_of_day
from tillbook.models import queries
from tillbook.models.forecast import forecast_category_revenue
from tillbook.models.payment_failure import predict_payment_failure
from tillbook.models.recommendations import recommend_products
from tillbook.models.repeat_purchase import predict_repeat_purchase
from tillbook.models.segments import segment_customers
from tillbook.operators.staging import stage
from tillbook.sources.tables import read_sales

CUTOFF = date(2025, 1, 1)


@pytest.fixture(scope="module")
def sold(sample_dir):
    """Return the cleaned sample sales from the SQL definition as a pandas DataFrame."""
    return run_sql_definition(sample_dir, "retail_cleaned").df()


@pytest.fixture(scope="module")
def fact(spark, sample_dir):
    return stage(read_fact(spark, sample_dir))


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_categories_are_predicted_from_names(spark, sample_dir):
    predictions_pdf = queries.predict_product_category(spark, sample_dir).toPandas()
    labeled_pdf = predictions_pdf.dropna(subset="known_category")
    assert (
        predictions_pdf.product_name.is_unique
        and predictions_pdf.predicted_category.notna().all()
    )
    assert (labeled_pdf.known_category == labeled_pdf.predicted_category).mean() >= 0.9


def test_product_label_does_not_leak_into_its_own_prediction(spark, tmp_path):
    def predict_categories(subdir, *products):
        rows = [
            sale(product_name=name, category=category) for name, category in products
        ]
        return sorted(
            collect_rows(
                queries.predict_product_category(
                    spark, write_data_dir(tmp_path / subdir, retail_data1=rows)
                )
            )
        )

    assert predict_categories(
        "one",
        (" Sofa", "furn"),
        ("SOFA", "home"),
        ("?", "misc"),
        (" ", "elec"),
        (None, "elec"),
    ) == [
        ("?", None, "Furniture"),
        ("sofa", "Furniture", None),
    ]
    assert predict_categories("two", ("sofa", "furn"), ("shirt", "cloth")) == [
        ("shirt", "Clothing", "Furniture"),
        ("sofa", "Furniture", "Clothing"),
    ]


def test_payment_failure_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scored_pdf = queries.predict_payment_failure(spark, sample_dir).toPandas()
    holdout = run_sql_definition(sample_dir, "sale_reports").filter(
        "place = 1 AND loaded_at >= '2025-01-01'"
    )
    assert_same_rows(
        scored_pdf.iloc[:, :3].values.tolist(),
        holdout.project("source, row_no, NOT successful").fetchall(),
    )
    assert compute_roc_auc(scored_pdf.failed, scored_pdf.failure_probability) >= 0.63
    assert abs(scored_pdf.failure_probability.mean() - scored_pdf.failed.mean()) <= 0.03


def test_holdout_labels_do_not_leak_into_payment_failure_model(spark, odd_dir):
    attempts_df = stage(dedup_by_status(read_sales(spark, odd_dir)))
    masked_status = F.when(
        F.col("loaded_at") < start_of_day(CUTOFF), F.col("payment_status")
    )
    original_scores, masked_scores = (
        predict_payment_failure(df, CUTOFF)
        .orderBy("source", "row_no")
        .toPandas()
        .failure_probability
        for df in (attempts_df, attempts_df.withColumn("payment_status", masked_status))
    )
    assert original_scores.between(0, 1).all() and np.allclose(
        original_scores, masked_scores, atol=1e-6
    )


def test_repeat_purchase_model_meets_auc_threshold(spark, sample_dir, sold):
    scored_pdf = (
        queries.predict_repeat_purchase(spark, sample_dir)
        .toPandas()
        .set_index("customer_id")
    )
    past_row_counts = (
        sold[sold.transaction_date < "2025-04-01"].groupby("customer_id").size()
    )
    returning_customer_ids = sold[(sold.year == 2025) & (sold.quarter == 2)].customer_id
    assert scored_pdf.past_rows.to_dict() == past_row_counts.to_dict()
    assert (
        scored_pdf.bought_again == scored_pdf.index.isin(returning_customer_ids)
    ).all()
    assert compute_roc_auc(scored_pdf.bought_again, scored_pdf.probability) >= 0.85


def test_revenue_forecast_meets_wape_threshold(spark, sample_dir, sold):
    forecast_pdf = (
        queries.forecast_category_revenue(spark, sample_dir)
        .toPandas()
        .set_index(["category", "year", "month"])
    )
    actual_revenue = sold.groupby(["category", "year", "month"]).revenue.sum()
    assert len(forecast_pdf) == 24 and np.allclose(
        forecast_pdf.actual_revenue, actual_revenue[forecast_pdf.index]
    )
    assert (
        forecast_pdf.forecast_revenue - forecast_pdf.actual_revenue
    ).abs().sum() <= 0.3 * forecast_pdf.actual_revenue.sum()


def test_forecast_extrapolates_seasonality_and_trend_despite_outlier_dates(spark):
    rows = [
        ("Clothing", year, month, 10.0)
        for year, level in ((2023, 16), (2024, 20))
        for month in range(1, 13)
        for _ in range(level * (2 if month == 2 else 1))
    ]
    rows += [("Clothing", 1899, 12, 1e9), ("Clothing", 2022, 1, 1e9)]
    history_df = spark.createDataFrame(
        rows, "category string, year int, month int, revenue double"
    )
    forecast_df = forecast_category_revenue(
        history_df, CUTOFF, 3, ["Clothing", "Furniture"]
    )
    expected = [("Clothing", 1, 250.0), ("Clothing", 2, 500.0), ("Clothing", 3, 250.0)]
    expected += [("Furniture", month, 0.0) for month in (1, 2, 3)]
    assert_same_rows(
        collect_rows(forecast_df, "category", "month", "forecast_revenue"), expected
    )


@pytest.mark.parametrize(
    ("first_year", "spike"), [(2023, 2), (2023, 14), (2023, 23), (2020, None)]
)
def test_steady_sales_forecast_is_robust_to_spikes_and_stale_history(
    spark, first_year, spike
):
    month_offsets = [n for n in range(24) for _ in range(220 if n == spike else 20)]
    rows = [("Clothing", first_year + n // 12, n % 12 + 1, 10.0) for n in month_offsets]
    history_df = spark.createDataFrame(
        rows, "category string, year int, month int, revenue double"
    )
    assert (
        collect_rows(
            forecast_category_revenue(history_df, CUTOFF, 6, ["Clothing"]),
            "forecast_revenue",
        )
        == [(200,)] * 6
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (predict_repeat_purchase, "bought_again"),
        (forecast_category_revenue, "actual_revenue"),
        (recommend_products, "bought_later"),
    ],
)
def test_holdout_sales_do_not_leak_into_model(fact, model, outcome):
    train_df = fact.where(F.col("transaction_date") < start_of_day(CUTOFF))
    assert_same_rows(
        model(fact, CUTOFF).drop(outcome).collect(),
        model(train_df, CUTOFF).drop(outcome).collect(),
    )


def test_segments_are_compact_and_numbered_by_spend(spark, sample_dir):
    segments_df = queries.customer_segments(spark, sample_dir)
    expected_rfm = run_sql_definition(sample_dir, "customer_rfm").project(
        "customer_id, recency_days, frequency, monetary"
    )
    assert_same_rows(segments_df.drop("segment").collect(), expected_rfm.fetchall())
    segments_pdf = segments_df.toPandas()
    log_features = np.log1p(
        segments_pdf[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf.segment).mean()
    squared_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.monetary.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) + 1 == segments_pdf.segment).mean() >= 0.99
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment - 1].sum()
        <= 0.32 * (scaled_features.values**2).sum()
    )


@pytest.mark.parametrize("positions", [1, 3, 5])
def test_few_distinct_feature_vectors_get_separate_segments(spark, positions):
    spends = [-5.0, 1.0, 1.001, 1.002, 1e6][:positions]
    rows = [(n, 10, 1, spends[n % positions]) for n in range(40)]
    rfm_df = spark.createDataFrame(
        rows, "customer_id bigint, recency_days int, frequency bigint, monetary double"
    )
    assert sorted(
        set(collect_rows(segment_customers(rfm_df), "segment", "monetary"))
    ) == list(enumerate(spends, 1))


def test_segmentation_handles_infinite_spend(spark):
    rows = [
        (n, 10, 1, spend)
        for n, spend in enumerate([0.0, 1e3, 1e30, 1e90, float("inf")])
    ]
    rfm_df = spark.createDataFrame(
        rows, "customer_id bigint, recency_days int, frequency bigint, monetary double"
    )
    assert sorted(
        collect_rows(segment_customers(rfm_df), "customer_id", "segment")
    ) == [(n, n + 1) for n in range(5)]


def test_recommendations_outperform_popularity_baseline(spark, sample_dir, sold):
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for row in sold.dropna(subset=["customer_id", "product_id"]).itertuples():
        (train_items if row.transaction_date < datetime(2025, 1, 1) else holdout_items)[
            row.customer_id
        ].add(row.product_id)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    ranking = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        customer: [item for item in ranking if item not in items][:5]
        for customer, items in train_items.items()
    }
    recommendations = collect_rows(queries.recommend_products(spark, sample_dir))
    assert sorted(rec[:2] for rec in recommendations) == [
        (customer, n) for customer in sorted(train_items) for n in range(1, 6)
    ]
    assert len({(customer, item) for customer, _, item, _ in recommendations}) == len(
        recommendations
    )
    for customer, _, item, bought_later in recommendations:
        assert (
            item in buyer_counts
            and item not in train_items[customer]
            and bought_later == (item in holdout_items[customer])
        )
    assert sum(rec[3] for rec in recommendations) > 1.3 * sum(
        len(holdout_items[customer] & set(items))
        for customer, items in baseline.items()
    )


def test_recommends_remaining_products_when_most_are_already_purchased(spark, tmp_path):
    purchases = {
        1: set(range(60)),
        2: set(range(60)) - {3, 59},
        3: set(range(0, 60, 2)),
        4: {0},
    }
    rows = [
        sale(None, customer_id=customer, product_id=item)
        for customer, items in purchases.items()
        for item in items
    ]
    ranking = sorted(
        range(60),
        key=lambda item: (-sum(item in items for items in purchases.values()), item),
    )
    expected = [
        (customer, rank, item, False)
        for customer, items in purchases.items()
        for rank, item in enumerate(
            [item for item in ranking if item not in items][:5], 1
        )
    ]
    assert_same_rows(
        queries.recommend_products(
            spark, write_data_dir(tmp_path, retail_data1=rows)
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("name", get_area_queries("models"))
def test_models_handle_empty_input(spark, empty_dir, name):
    rows = get_area_queries("models")[name](spark, empty_dir).collect()
    assert [row[-2:] for row in rows] == (
        [(0.0, 0.0)] * 24 if name == "forecast_category_revenue" else []
    )
