"""Tests that evaluate the models on held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom.catalog import JOBS
from starloom.models.classifier import predict_probability
from starloom.models.demand import FORECAST_START
from starloom.models.orders import CUTOFF_DAY
from starloom.models.product_types import predict_types
from starloom.models.recommendations import recommend
from starloom.models.segments import with_segments
from tests.support import (
    assert_rows_equal,
    to_multiset,
    submit_jobs_concurrently,
    sample_dir,
    run_specification,
)

# Classifier job -> (specification of its examples, date column, label column, probability column).
CLASSIFIERS = {
    "predict_order_delay": (
        "delay_examples",
        "order_date",
        "is_delayed",
        "delay_probability",
    ),
    "predict_campaign_uptake": (
        "offer_examples",
        "offer_date",
        "was_availed",
        "uptake_probability",
    ),
}


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def results(request, spark, sample):
    yield from submit_jobs_concurrently(
        request, lambda job: JOBS[job](spark, sample).toArrow()
    )


@pytest.mark.parametrize(("job", "least_area"), list(zip(CLASSIFIERS, [0.68, 0.6])))
def test_classifiers_meet_min_auc_and_outperform_base_rate(
    job, least_area, results, sample
):
    spec, date_col, label_col, probability_col = CLASSIFIERS[job]
    predictions = results[job].result()
    assert_rows_equal(
        predictions,
        run_specification(sample, f"{spec} WHERE {date_col} >= '{CUTOFF_DAY}'"),
    )
    train_labels = run_specification(
        sample, f"{spec} WHERE {date_col} < '{CUTOFF_DAY}'"
    )[label_col].to_numpy()
    actual = predictions[label_col].to_numpy()
    predicted = predictions[probability_col].to_numpy()
    auc = (
        np.sign(np.subtract.outer(predicted[actual], predicted[~actual])).mean() + 1
    ) / 2
    assert auc >= least_area
    assert np.mean((predicted - actual) ** 2) < np.mean(
        (train_labels.mean() - actual) ** 2
    )


@pytest.mark.parametrize("job", ["impute_product_type"])
def test_product_type_imputation_meets_min_holdout_accuracy(job, results):
    products = results[job].result().to_pandas()
    held_out = products[products.product_role == "held_out"]
    assert (held_out.predicted_type == held_out.listed_type).mean() >= 0.65
    assert len(products) > len(held_out) and products.predicted_type.notna().all()
    assert not products.duplicated(["product_id", "product_name"]).any()


@pytest.mark.parametrize("job", ["recommend_products"])
def test_recommendations_outperform_popularity_baseline(job, results, sample):
    train_items, test_pairs = defaultdict(set), set()
    for user, product, day in to_multiset(run_specification(sample, "first_purchases")):
        if day < CUTOFF_DAY:
            train_items[user].add(product)
        else:
            test_pairs.add((user, product))
    buyer_counts = Counter(
        product for products in train_items.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (u, p)
        for u in train_items
        for p in [p for p in best_sellers if p not in train_items[u]][:10]
    }

    recs = results[job].result().to_pandas().sort_values(["user_id", "place"])
    assert set(recs.user_id) == set(train_items)
    for user, user_recs in recs.groupby("user_id"):
        assert (
            list(user_recs.place) == list(range(1, 11))
            and user_recs.score.is_monotonic_decreasing
        )
        assert (
            len(set(user_recs.product_id) & set(buyer_counts) - train_items[user]) == 10
        )
    assert len(set(zip(recs.user_id, recs.product_id)) & test_pairs) >= 1.2 * len(
        baseline & test_pairs
    )


@pytest.mark.parametrize(("scale", "error_ratio"), [("sf0.01", 1.1), ("sf0.1", 0.9)])
def test_forecast_error_is_within_ratio_of_trailing_mean_baseline(
    spark, scale, error_ratio
):
    demand = Counter(
        {
            row[:2]: row[2]
            for row in to_multiset(run_specification(sample_dir(scale), "daily_demand"))
        }
    )
    trailing_days = [FORECAST_START - timedelta(lag) for lag in range(1, 29)]
    rows = JOBS["forecast_daily_demand"](spark, sample_dir(scale)).collect()
    error = baseline_error = 0
    for product_type, day, actual, forecast in rows:
        assert actual == demand[product_type, day] and forecast >= 0
        error += abs(forecast - actual)
        baseline_error += abs(
            np.mean([demand[product_type, d] for d in trailing_days]) - actual
        )
    assert len(rows) == 92 * len({row.product_type for row in rows}) > 0
    assert error <= error_ratio * baseline_error


def test_holdout_labels_do_not_leak_into_predictions(spark):
    def get_predictions(holdout_label):
        examples_df = spark.range(0, 300, 1, 1).selectExpr(
            "id",
            "id % 5 AS size",
            "nullif(id % 3, 0) AS kind",
            f"if(id < 200, id % 3 = 1 OR id % 7 = 0, {holdout_label}) AS outcome",
        )
        is_training = col("id") < 200
        scored_df = predict_probability(
            examples_df, "outcome", is_training, ["size"], ["kind"], "id"
        )
        return to_multiset(scored_df, "id", "probability")

    assert get_predictions("true") == get_predictions("false")


def test_predict_types_ignores_case_and_falls_back_to_majority_class(spark):
    train_data = [
        ("steel saw", "tools"),
        ("steel rasp", "tools"),
        ("red balm", "cosmetics"),
    ]
    train_df = spark.createDataFrame(
        train_data, "product_name string, product_type string"
    )
    expected = [("new BALM", "cosmetics"), ("unheard of", "tools"), ("?!", "tools")]
    unlabeled_df = spark.createDataFrame(
        [row[:1] for row in expected], "product_name string"
    )
    assert_rows_equal(predict_types(train_df, unlabeled_df), expected)


def test_segmentation_handles_fewer_rows_than_segments_and_constant_feature(spark):
    df = spark.sql("VALUES (1, -5), (1, 0), (1, 90) AS t(orders, amount)")
    segments = {r.amount: r.segment for r in with_segments(df, df.columns, 5).collect()}
    assert segments[-5] == segments[0] != segments[90]


def test_recommend_returns_all_unpurchased_products_when_fewer_than_k(any_spark):
    purchases = [("all", "a"), ("all", "b"), ("all", "c"), ("one", "a")]
    purchases_df = any_spark.createDataFrame(
        purchases, "user_id string, product_id string"
    )
    recs_df = recommend(purchases_df, places=10, tastes=4).select(
        "user_id", "product_id"
    )
    assert_rows_equal(recs_df, [("one", "b"), ("one", "c")])
