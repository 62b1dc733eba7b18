"""Tests that ML models beat simple baselines on held-out data, avoid data leakage, and handle very small datasets."""

from collections import ChainMap, Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, time
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.definitions import load_sql_definition
from ordermart.learning import (
    categories,
    comments,
    complaints,
    delivery,
    demand,
    queries,
)
from ordermart.learning.hubs import place_hubs
from ordermart.learning.training import load_model
from ordermart.models.marts import PRODUCT_MEASURES
from ordermart.models.warehouse import Warehouse
from ordermart.operators.frames import create_literal_df
from ordermart.session import run_concurrently
from ordermart.sources.schemas import REVIEWS, to_ddl
from ordermart.sources.store import TableStore
from tests.comparison import assert_rows_equal, to_sorted_rows, run_sql
from tests.sessions import get_selected_param_values
from tests.shops import read_shop, write_exports

CUTOFF = datetime.combine(queries.DEFAULT_CUTOFF, time())
FORECAST_START = datetime.combine(queries.DEFAULT_FORECAST_START, time())


@pytest.fixture(scope="module")
def large_dir(samples):
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def backtests(request, spark, large_dir):
    """Run the selected tests' queries concurrently on the large sample and return their futures by query name."""

    def run_query(name):
        return getattr(queries, name)(spark, large_dir).toArrow().to_pandas()

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in set(get_selected_param_values(request, "result"))
        }


@pytest.fixture
def result(request, backtests):
    return backtests[request.param].result()


def parametrize_backtest(query_name):
    return pytest.mark.parametrize("result", [query_name], indirect=True)


def _area_under_curve(scores, labels):
    is_labeled = labels.notna()
    ranks = scores[is_labeled].rank()
    is_positive = labels[is_labeled].astype(bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def _build_reviews_df(spark, scored_texts):
    rows = [
        (n, f"r{n}", f"o{n}", score, None, text, CUTOFF, None)
        for n, (score, text) in enumerate(scored_texts)
    ]
    return comments.prepare_review_comments(
        create_literal_df(spark, rows, to_ddl(REVIEWS.columns))
    )


@pytest.mark.parametrize(
    "result, outcome, least",
    [
        ("predict_late_delivery", "late", 0.8),
        ("classify_review_comments", "negative", 0.88),
        ("predict_repeat_purchase", "repeat", 0.85),
    ],
    indirect=["result"],
)
def test_classifiers_meet_minimum_auc_on_held_out_data(result, outcome, least):
    assert (
        result.iloc[:, 0].is_unique
        and result[f"{outcome}_probability"].between(0, 1).all()
    )
    assert (
        _area_under_curve(result[f"{outcome}_probability"], result[f"actual_{outcome}"])
        >= least
    )


@pytest.mark.parametrize(
    "result, outcomes",
    [
        ("predict_late_delivery", "late_delivery_outcomes"),
        ("predict_delivery_days", "delivery_day_outcomes"),
        ("classify_review_comments", "comment_outcomes"),
        ("predict_repeat_purchase", "repeat_purchase_outcomes"),
        ("forecast_category_demand", "weekly_demand_outcomes"),
    ],
    indirect=["result"],
)
def test_backtest_rows_and_labels_match_reference_sql(result, outcomes, large_dir):
    expected = run_sql(load_sql_definition(outcomes), large_dir)
    assert_rows_equal(
        pa.Table.from_pandas(result[expected.column_names], expected.schema), expected
    )


@parametrize_backtest("predict_delivery_days")
def test_delivery_day_predictions_beat_median_baseline(result):
    assert (result.predicted_days >= 0).all()
    mae = (result.predicted_days - result.actual_days).abs().mean()
    assert mae <= 0.8 * (result.actual_days.median() - result.actual_days).abs().mean()


@parametrize_backtest("suggest_product_categories")
def test_category_suggestions_meet_minimum_accuracy(result):
    labeled = result.dropna(subset="known_category")
    assert (
        result.suggested_category.isin(labeled.known_category).all()
        and result.confidence.between(0, 1).all()
    )
    assert (labeled.suggested_category == labeled.known_category).mean() >= 0.7


@parametrize_backtest("forecast_category_demand")
def test_forecast_beats_last_week_baseline(result, large_dir):
    sql = f"""SELECT lower(trim(product_category_name, ' ')), count()
              FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)
              WHERE date_trunc('week', order_purchase_timestamp) + INTERVAL 7 DAYS = '{FORECAST_START}' GROUP BY ALL"""
    baseline = result.product_category_name.map(
        dict(to_sorted_rows(run_sql(sql, large_dir)))
    ).fillna(0)
    assert (
        set(result.product_category_name.value_counts()) == {8}
        and (result.forecast_items >= 0).all()
    )
    assert (result.forecast_items - result.actual_items).abs().sum() < (
        baseline - result.actual_items
    ).abs().sum()


@parametrize_backtest("recommend_products")
def test_recommendations_beat_popularity_baseline(result, large_dir):
    sql = f"""SELECT DISTINCT customer_unique_id, product_id, order_purchase_timestamp < '{CUTOFF}' AS is_past
              FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
              WHERE product_id IS NOT NULL AND is_past IS NOT NULL"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_past in to_sorted_rows(run_sql(sql, large_dir)):
        (history if is_past else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    assert set(result.customer_unique_id) == set(history) and set(
        result.product_id
    ) <= set(buyer_counts)
    for customer, recommendations in result.sort_values("position").groupby(
        "customer_unique_id"
    ):
        assert (
            list(recommendations.position) == list(range(1, 11))
            and recommendations.score.is_monotonic_decreasing
        )
        assert len(set(recommendations.product_id) - history[customer]) == 10
        hits += not holdout[customer].isdisjoint(recommendations.product_id)
        baseline_hits += not holdout[customer].isdisjoint(
            islice((p for p in popular_products if p not in history[customer]), 10)
        )
    assert hits > baseline_hits


@parametrize_backtest("cluster_customers")
def test_customer_clusters_are_compact_and_deterministic(result, spark, large_dir):
    points = np.log1p(
        result[["recency_days", "frequency", "monetary"]].astype(float).clip(lower=0)
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        squared_distances[np.arange(len(points)), result.segment].sum()
        <= 0.4 * (points**2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95
    rerun_df = queries.cluster_customers(spark, large_dir).select(
        "customer_unique_id", "segment"
    )
    assert_rows_equal(rerun_df, zip(result.customer_unique_id, result.segment))


@parametrize_backtest("delivery_hub_placement")
def test_hub_placement_matches_order_level_kmeans(result, large_dir):
    sql = f"""SELECT zip_code_prefix, latitude, longitude FROM shop_orders JOIN customers USING (customer_id)
              JOIN ({load_sql_definition("zip_prefix_centres")}) ON zip_code_prefix = customer_zip_code_prefix ORDER BY 1"""
    orders = run_sql(sql, large_dir).to_pandas()
    points = orders[["latitude", "longitude"]].to_numpy()
    weights = orders.groupby("zip_code_prefix").latitude.transform("size").to_numpy()

    def compute_squared_distances(hubs):
        return ((points[:, None] - np.array(hubs)) ** 2).sum(axis=2)

    hubs = [points[weights.argmax()]]
    for _ in range(7):
        hubs.append(
            points[(weights * compute_squared_distances(hubs).min(axis=1)).argmax()]
        )
    for _ in range(10):
        cluster_masks = [
            compute_squared_distances(hubs).argmin(axis=1) == index
            for index in range(8)
        ]
        hubs = [
            points[mask].mean(axis=0) if mask.any() else hub
            for hub, mask in zip(hubs, cluster_masks)
        ]
    expected = [
        (index + 1, *hubs[index].tolist(), int(cluster_masks[index].sum()))
        for index in range(8)
    ]
    assert_rows_equal(result.itertuples(index=False), expected)


def test_hub_count_does_not_exceed_distinct_locations(spark):
    schema = "zip_code_prefix int, orders bigint, latitude double, longitude double"
    points_df = create_literal_df(
        spark, [(7, 2, 1.0, 1.0), (3, 2, 5.0, 5.0), (9, 1, 5.0, 5.0)], schema
    )
    assert_rows_equal(place_hubs(points_df), [(1, 5.0, 5.0, 3), (2, 1.0, 1.0, 2)])
    assert place_hubs(points_df.limit(0)).isEmpty()


def test_complaint_topics_map_to_product_categories(spark):
    # Synthetic comments: two complaint topics, plus filler words that also appear in positive reviews.
    texts = [
        (1, "the parcel cracked shattered broken"),
        (2, "the parcel slow late waiting"),
        (5, "the parcel fine"),
    ]
    items_df = create_literal_df(
        spark,
        [(f"o{n}", f"p{n % 3}") for n in range(90)],
        "order_id string, product_id string",
    )
    products_df = create_literal_df(
        spark,
        [("p0", "glass"), ("p1", "beds")],
        "product_id string, product_category_name string",
    )
    topics_df = complaints.summarize_complaint_topics(
        _build_reviews_df(spark, texts * 30 + [(1, "?!")]),
        items_df,
        products_df,
        topics=2,
    )
    actual = {
        row.product_category_name: (set(row.top_words[:3]), row.review_count)
        for row in topics_df.collect()
    }
    assert actual == {
        "glass": ({"cracked", "shattered", "broken"}, 30),
        "beds": ({"slow", "late", "waiting"}, 30),
        None: (set(), 1),
    }


def test_saved_model_scores_new_comments_case_insensitively(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.01")
    queries.classify_review_comments(spark, data_dir, str(tmp_path))
    model = load_model(TableStore(spark, str(tmp_path)), comments.COMMENT_MODEL)
    sql = "SELECT string_agg(review_comment_message, ' ') FROM order_reviews WHERE review_score = 1"
    [(negative_text,)] = to_sorted_rows(run_sql(sql, data_dir))
    reviews_df = _build_reviews_df(
        spark,
        [(None, negative_text), (None, f"  {negative_text.upper()} "), (None, "🙂")],
    )
    original_prob, uppercase_prob, emoji_prob = (
        prob
        for _, prob, _ in to_sorted_rows(comments.score_comments(model, reviews_df))
    )
    assert original_prob == uppercase_prob > 0.5 > emoji_prob


@pytest.mark.parametrize(
    "query, outcome, cutoff",
    [
        (queries.predict_repeat_purchase, "actual_repeat", CUTOFF),
        (queries.forecast_category_demand, "actual_items", FORECAST_START),
        (queries.recommend_products, "", CUTOFF),
    ],
)
def test_post_cutoff_orders_do_not_leak_into_predictions(
    spark, messy_dir, tmp_path, query, outcome, cutoff
):
    shop = read_shop(messy_dir)
    shop["shop_orders"] = [
        row
        for row in shop["shop_orders"]
        if (row["order_purchase_timestamp"] or cutoff) < cutoff
    ]
    data_dirs = [messy_dir, write_exports(tmp_path, shop)]
    predictions = run_concurrently(
        spark,
        lambda data_dir: query(spark, data_dir).drop(outcome).toArrow(),
        data_dirs,
    )
    assert_rows_equal(*predictions.values())


def test_post_purchase_columns_do_not_leak_into_delivery_features(spark, messy_dir):
    models = Warehouse.from_exports(spark, messy_dir)
    post_purchase_cols = [
        "order_status",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ]
    orders_df = models["stg_orders"]
    masked_df = orders_df.withColumns(
        {name: F.nullif(name, name) for name in post_purchase_cols}
    )

    def collect_features(df):
        features_df = delivery.build_order_features(
            ChainMap({"stg_orders": df}, models)
        )
        return features_df.select("order_id", *delivery.FEATURES).toArrow()

    assert_rows_equal(
        *run_concurrently(spark, collect_features, [orders_df, masked_df]).values()
    )


def test_product_label_does_not_leak_into_its_own_suggestion(spark, tidy_dir):
    products_df = Warehouse.from_exports(spark, tidy_dir)["stg_products"].where(
        "product_id != 'p3'"
    )
    suggestions_df = categories.suggest_categories(products_df)
    assert_rows_equal(
        suggestions_df, [("p1", "beleza", None, None), ("p2", None, "beleza", 1.0)]
    )


def test_recommends_all_unpurchased_products_in_small_catalog(spark, tidy_dir):
    recommendations_df = queries.recommend_products(spark, tidy_dir)
    assert_rows_equal(recommendations_df.drop("score"), [("u2", 1, "p3")])


def test_models_predict_without_training_data(spark, messy_dir):
    def collect_predictions(query):
        return (
            query(spark, messy_dir, cutoff=CUTOFF.date().replace(year=2000))
            .toArrow()
            .column(1)
            .to_numpy()
        )

    model_queries = [
        queries.predict_late_delivery,
        queries.predict_delivery_days,
        queries.classify_review_comments,
    ]
    for predictions in run_concurrently(
        spark, collect_predictions, model_queries
    ).values():
        assert (
            len(predictions) > 0
            and np.isfinite(predictions).all()
            and (predictions >= 0).all()
        )


def test_suggestions_scale_to_five_thousand_categories(spark):
    # Derive each product's seven measures from the base-4 digits of its category number.
    measure_exprs = [
        f"int(pow(10, 1 + id % 5000 div {4**i} % 4)) AS {name}"
        for i, name in enumerate(PRODUCT_MEASURES)
    ]
    key_exprs = [
        "string(id) AS product_id",
        "string(id % 5000) AS product_category_name",
    ]
    products_df = spark.range(20_000).selectExpr(*key_exprs, *measure_exprs)
    correct_df = categories.suggest_categories(products_df).where(
        "suggested_category = known_category AND confidence > 0.9"
    )
    assert correct_df.count() > 19_500


def test_forecast_uses_full_history_since_launch_and_is_robust_to_outliers(spark):
    def forecast_by_category(initial_units: int) -> dict:
        sales = [("young", week, 1_000) for week in range(-30, 0)]
        sales += [
            ("steady", week, 5_000 if week == -4 else 50) for week in range(-88, 0)
        ]
        sales += [
            ("old", week, initial_units if week < -85 else 10) for week in range(-88, 0)
        ]
        weekly_df = create_literal_df(
            spark, sales, "product_category_name string, week int, units bigint"
        )
        return {
            row[0]: row[2]
            for row in demand.forecast_demand(
                weekly_df, FORECAST_START.date(), weeks=1
            ).collect()
        }

    assert forecast_by_category(10) == pytest.approx(
        {"young": 1_000, "steady": 50, "old": 10}
    )
    assert forecast_by_category(100)["old"] > 10.1


def test_finds_topic_from_words_outside_top_two_thousand(spark):
    # Synthetic comments.
    common_text = " ".join(f"word{index}" for index in range(2_100))
    texts = [(1, common_text)] * 12 + [(2, "rusty hinge")] * 8 + [(5, "fine")] * 20
    topic_counts_df = (
        complaints.assign_topics(_build_reviews_df(spark, texts), topics=2)
        .groupBy("top_words")
        .count()
    )
    assert (["hinge", "rusty"], 8) in to_sorted_rows(topic_counts_df)


@parametrize_backtest("review_complaint_topics")
def test_top_words_have_limited_overlap_across_topics(result):
    top_words = result.drop_duplicates("topic").top_words
    assert (
        len(top_words) > 4
        and max(Counter(word for words in top_words for word in words).values()) <= 4
    )
    assert np.allclose(
        result.groupby("product_category_name", dropna=False).topic_share.sum(), 1
    )
