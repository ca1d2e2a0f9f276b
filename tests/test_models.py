"""Check that each model beats a baseline on holdout data and has no target leakage."""

import os
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from orderloom.models import categories, customers, demand, reversals, suggestions
from orderloom.models.calendar import DailyCounts
from orderloom.models.period import Period
from orderloom.queries import predictions
from orderloom.queries.predictions import SECOND_HALF_OF_2023 as PERIOD
from orderloom.schema import Frames
from orderloom.sources.dataset import Dataset
from tests.support import to_multiset, create_df, run_sql, collect_tuples, values

FEATURE_WINDOW_FILTER = "order_ts >= '2023-01-01' AND order_ts < '2023-07-01'"
LABEL_WINDOW_FILTER = "order_ts >= '2023-07-01' AND order_ts < '2024-01-01'"
BEFORE_CUTOFF_FILTER = "order_ts < TIMESTAMP '2023-07-01 00:00:00Z'"
PURCHASES_SQL = """stored_order_items JOIN stored_orders USING (order_id) JOIN stored_customers USING (customer_id)
    WHERE quantity > 0"""

# Expected values for every column of each query except the last, which is the model output.
GROUND_TRUTH_SQL = {
    predictions.sku_demand_forecast: f"""
        SELECT sku, sum(quantity) FILTER ({FEATURE_WINDOW_FILTER}) AS past, coalesce(sum(quantity) FILTER ({LABEL_WINDOW_FILTER}), 0)
        FROM stored_order_items JOIN stored_orders USING (order_id) WHERE quantity > 0 GROUP BY sku HAVING past > 0""",
    predictions.daily_orders_forecast: """
        SELECT day::DATE, (SELECT count(*) FROM stored_orders WHERE order_ts::DATE = day)
        FROM range(DATE '2023-07-01', DATE '2024-01-01', INTERVAL 1 DAY) AS days (day)""",
    predictions.repeat_purchase_scores: f"""
        SELECT customer_id, count(*) FILTER ({FEATURE_WINDOW_FILTER}) AS past, bool_or({LABEL_WINDOW_FILTER})
        FROM stored_orders JOIN stored_customers USING (customer_id) GROUP BY customer_id HAVING past > 0""",
    predictions.order_reversal_risk: """
        SELECT order_id, CASE WHEN status IN ('cancelled', 'refunded') THEN true
                              WHEN status IN ('placed', 'processing', 'shipped') THEN false END
        FROM stored_orders WHERE order_ts >= '2023-07-01'""",
    predictions.customer_segments: """
        SELECT customer_id, (SELECT max(order_ts)::DATE FROM stored_orders) - max(order_ts)::DATE, count(*),
               sum(total_amount)
        FROM stored_orders JOIN stored_customers USING (customer_id) GROUP BY customer_id""",
    predictions.sku_recommendations: f"""
        SELECT customer_id, count(DISTINCT sku) FROM {PURCHASES_SQL} AND order_ts < '2023-07-01' GROUP BY customer_id""",
    predictions.sku_category_prediction: """
        SELECT sku, count(DISTINCT order_id), first(category ORDER BY lines DESC, category)
        FROM (SELECT *, count(category) OVER (PARTITION BY sku, category) AS lines FROM stored_order_items)
        GROUP BY sku""",
}


def run(spark, query, data_dir):
    """Run a query, check its non-model columns against the ground truth, and return a pandas DataFrame."""
    result = query(spark, data_dir).toArrow()
    assert to_multiset(result.drop_columns(result.column_names[-1])) == to_multiset(
        run_sql(data_dir, GROUND_TRUTH_SQL[query])
    )
    return result.to_pandas()


def area_under_curve(labels, scores):
    positive = labels.astype(bool)
    return (
        scores.rank()[positive].sum() - positive.sum() * (positive.sum() + 1) / 2
    ) / (positive.sum() * (~positive).sum())


def total_absolute_error(actual, forecast):
    return (actual - forecast).abs().sum()


def purchases(data_dir):
    history = defaultdict(set)
    holdout = defaultdict(set)
    rows = run_sql(
        data_dir,
        f"SELECT customer_id, sku, order_ts < '2023-07-01' FROM {PURCHASES_SQL}",
    )
    for customer_id, sku, in_history in collect_tuples(rows):
        (history if in_history else holdout)[customer_id].add(sku)
    return history, holdout


@pytest.fixture
def small(spark, small_dir):
    return Dataset(spark, small_dir)


@pytest.fixture
def large(spark):
    return Dataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.mark.parametrize("query", GROUND_TRUTH_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_predictions_are_valid_with_sparse_or_empty_history(
    spark, request, folder, query
):
    predicted = run(spark, query, request.getfixturevalue(folder)).iloc[:, -1]
    assert predicted.notna().all()
    if predicted.dtype == float:
        assert predicted.between(0, 1 if predicted.name == "score" else 1e18).all()


def test_sku_demand_forecast_beats_previous_period_baseline(spark, medium_dir):
    pdf = run(spark, predictions.sku_demand_forecast, medium_dir)
    assert total_absolute_error(
        pdf.actual_units, pdf.predicted_units
    ) <= 0.9 * total_absolute_error(pdf.actual_units, pdf.past_units)


def test_daily_orders_forecast_beats_mean_baseline(spark, medium_dir):
    pdf = run(spark, predictions.daily_orders_forecast, medium_dir)
    [(baseline,)] = collect_tuples(
        run_sql(
            medium_dir,
            f"SELECT count(*) / 181 FROM stored_orders WHERE {FEATURE_WINDOW_FILTER}",
        )
    )
    assert total_absolute_error(
        pdf.actual_orders, pdf.expected_orders
    ) <= 0.8 * total_absolute_error(pdf.actual_orders, baseline)


def test_repeat_purchase_scores_meet_auc_threshold(spark, medium_dir):
    pdf = run(spark, predictions.repeat_purchase_scores, medium_dir)
    assert area_under_curve(pdf.ordered_again, pdf.score) >= 0.7


@pytest.mark.parametrize(
    "first_day", ["2022-01-01", "2022-07-01", "2022-12-30", "2023-01-01"]
)
def test_forecasts_and_scores_are_robust_to_history_length(large, first_day):
    orders = large.stored_orders.where(f"order_ts >= TIMESTAMP '{first_day} 00:00:00Z'")
    daily_pdf = demand.daily_orders_forecast(orders, PERIOD).toPandas()
    [(baseline,)] = collect_tuples(
        run_sql(
            large.folder,
            f"SELECT count(*) / 181 FROM stored_orders WHERE {FEATURE_WINDOW_FILTER}",
        )
    )
    assert total_absolute_error(
        daily_pdf.actual_orders, daily_pdf.expected_orders
    ) <= 0.8 * total_absolute_error(daily_pdf.actual_orders, baseline)
    sku_pdf = demand.sku_demand_forecast(
        orders, large.stored_order_items, PERIOD
    ).toPandas()
    assert total_absolute_error(
        sku_pdf.actual_units, sku_pdf.predicted_units
    ) <= 0.9 * total_absolute_error(sku_pdf.actual_units, sku_pdf.past_units)
    scores_pdf = customers.repeat_purchase_scores(
        large.stored_customers, orders, PERIOD
    ).toPandas()
    assert area_under_curve(scores_pdf.ordered_again, scores_pdf.score) >= 0.7
    assert scores_pdf.score.mean() == pytest.approx(
        scores_pdf.ordered_again.mean(), abs=0.1
    )


@pytest.mark.parametrize("stray_day", ["2022-03-01", "1970-01-01"])
def test_forecast_is_robust_to_outlier_order_date(large, stray_day):
    recent_df = large.stored_orders.where(
        "order_ts >= TIMESTAMP '2023-01-01 00:00:00Z'"
    )
    outlier_df = recent_df.limit(1).withColumn(
        "order_ts", lit(f"{stray_day} 12:00:00Z").cast("timestamp")
    )
    baseline, perturbed = (
        demand.daily_orders_forecast(df, PERIOD).toPandas()
        for df in (recent_df, recent_df.union(outlier_df))
    )
    assert (
        total_absolute_error(baseline.expected_orders, perturbed.expected_orders)
        < 0.05 * baseline.expected_orders.sum()
    )


def test_forecast_extrapolates_exponential_growth():
    days = np.arange(19_000, 19_900)
    counts = np.random.default_rng(1).poisson(50 * 3 ** ((days - days[0]) / 365))
    forecast = DailyCounts(days[:720], counts[:720]).forecast(days[720:])
    assert forecast.sum() == pytest.approx(counts[720:].sum(), rel=0.05)


def test_explode_ranks_distributes_skewed_customer_across_partitions(spark):
    ranked_df = suggestions.explode_ranks(
        create_df(spark, [(20_000,), (3,)], "known long"), col("known")
    )
    partition_sizes = values(
        ranked_df.withColumn("task", spark_partition_id()).groupBy("task").count(),
        "count",
    )
    assert (
        sum(partition_sizes) == ranked_df.distinct().count() == 20_003
        and max(partition_sizes) < 8_000
    )


def test_reversal_scores_meet_auc_threshold(spark, medium_dir):
    pdf = run(spark, predictions.order_reversal_risk, medium_dir).dropna(
        subset="reversed"
    )
    assert area_under_curve(pdf.reversed, pdf.score) >= 0.7


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    pdf = run(spark, predictions.customer_segments, medium_dir)
    spend = pdf.lifetime_spend.astype(float).clip(lower=0)
    features = pdf[["recency_days"]].assign(
        frequency=np.log1p(pdf.orders_count), spend=np.log1p(spend)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    inertia = (
        ((features - features.groupby(pdf.segment).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(pdf.segment) == set(range(5)) and inertia <= 0.32 * features.size


def test_each_customer_gets_own_segment_when_fewer_customers_than_segments(odd):
    segments_df = customers.customer_segments(
        odd.stored_customers.where("customer_id IN (1, 2)"), odd.stored_orders
    )
    assert to_multiset(segments_df.select("segment")) == to_multiset([(0,), (1,)])


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    pdf = run(spark, predictions.sku_recommendations, medium_dir)
    history, holdout = purchases(medium_dir)
    buyer_counts = Counter(sku for skus in history.values() for sku in skus)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline_hits = sum(
        len(
            holdout[c].intersection(
                [s for s in popular_skus if s not in history[c]][:10]
            )
        )
        for c in history
    )
    hits = sum(
        len(holdout[row.customer_id].intersection(row.suggested_skus))
        for row in pdf.itertuples()
    )
    assert hits >= 1.1 * baseline_hits


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_recommendations_fill_top_ten_with_unpurchased_skus(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history, _ = purchases(data_dir)
    for row in run(spark, predictions.sku_recommendations, data_dir).itertuples():
        candidates = set().union(*history.values()) - history[row.customer_id]
        assert (
            len(row.suggested_skus)
            == len(candidates.intersection(row.suggested_skus))
            == min(10, len(candidates))
        )


def test_category_predictions_meet_accuracy_threshold(spark, medium_dir):
    pdf = run(spark, predictions.sku_category_prediction, medium_dir).dropna(
        subset="known_category"
    )
    eval_pdf = pdf[pdf.orders_count >= 5]
    assert (eval_pdf.known_category == eval_pdf.predicted_category).mean() >= 0.9


def test_future_orders_and_account_status_do_not_leak_into_predictions(small):
    flipped_df = small.stored_customers.withColumn("is_active", ~col("is_active"))
    masked_tables = Frames(
        flipped_df,
        small.stored_orders.where(BEFORE_CUTOFF_FILTER),
        small.stored_order_items,
    )
    for model in (
        lambda tables: demand.sku_demand_forecast(
            tables.orders, tables.order_items, PERIOD
        ).drop("actual_units"),
        lambda tables: demand.daily_orders_forecast(tables.orders, PERIOD).drop(
            "actual_orders"
        ),
        lambda tables: customers.repeat_purchase_scores(
            tables.customers, tables.orders, PERIOD
        ).drop("ordered_again"),
        lambda tables: suggestions.sku_recommendations(tables, PERIOD),
    ):
        assert to_multiset(model(masked_tables)) == to_multiset(model(small.stored))


def test_future_statuses_do_not_leak_into_reversal_scores(small):
    orders = small.stored_orders
    altered_orders = orders.withColumn(
        "status", when(expr(BEFORE_CUTOFF_FILTER), col("status")).otherwise("refunded")
    )
    original_scores, altered_scores = (
        reversals.order_reversal_risk(df, PERIOD).drop("reversed")
        for df in (orders, altered_orders)
    )
    assert to_multiset(original_scores) == to_multiset(altered_scores)


def test_sku_category_does_not_leak_into_its_own_prediction(spark):
    def predict_categories(*items):
        records = [
            (order_id, 1, sku, 1, 10**order_id, category)
            for order_id, (sku, category) in enumerate(items)
        ]
        df = create_df(spark, records, "stored_order_items")
        return dict(
            collect_tuples(
                categories.sku_category_prediction(df).select(
                    "sku", "predicted_category"
                )
            )
        )

    assert predict_categories(("A1", "Tea"), ("B1", None)) == {"A1": None, "B1": "Tea"}
    for own_category in ("Tea", "Art", None):
        actual = predict_categories(("A1", own_category), ("B1", "Tea"), ("B2", "Pots"))
        assert actual == {"A1": "Pots", "B1": "Pots", "B2": "Tea"}


def test_periods_align_to_calendar_months():
    period = Period(date(2024, 1, 1), months=2)
    assert (period.last_day, period.previous.first_day) == (
        date(2024, 2, 29),
        date(2023, 11, 1),
    )
    with pytest.raises(ValueError):
        Period(date(2024, 1, 2))
