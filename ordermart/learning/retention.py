"""Train and score a repeat purchase model."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.learning.training import fit, positive_probability
from ordermart.scratch import materialize

REPEAT_MODEL = "repeat_purchase_model"
HORIZON = timedelta(days=180)
FEATURES = (
    "log_orders",
    "has_repeated",
    "years_idle",
    "log_days_idle",
    "log_days_known",
)


def build_customer_features(
    orders: DataFrame, as_of: date, horizon: timedelta = HORIZON
) -> DataFrame:
    """Compute `FEATURES` per customer from orders before `as_of`, and label repeat purchases within `horizon`."""
    order_age_days = F.datediff(F.lit(as_of), "order_purchase_date")
    prior_order_age_days = F.when(order_age_days > 0, order_age_days)
    customers = (
        orders.filter(
            F.col("customer_unique_id").isNotNull() & (order_age_days > -horizon.days)
        )
        .groupBy("customer_unique_id")
        .agg(
            F.count(prior_order_age_days).alias("prior_order_count"),
            F.min(prior_order_age_days).alias("days_idle"),
            F.max(prior_order_age_days).alias("days_known"),
            F.bool_or(order_age_days <= 0).alias("actual_repeat"),
        )
    )
    return customers.filter("prior_order_count > 0").selectExpr(
        "customer_unique_id",
        "prior_order_count",
        "actual_repeat",
        "ln(prior_order_count) AS log_orders",
        "double(prior_order_count > 1) AS has_repeated",
        "days_idle / 365 AS years_idle",
        "log1p(days_idle) AS log_days_idle",
        "log1p(days_known) AS log_days_known",
    )


def train_repeat_model(
    orders: DataFrame, cutoff: date, horizon: timedelta = HORIZON
) -> PipelineModel:
    """Train on customer features as of `cutoff - horizon`, so that all labels are observed by `cutoff`."""
    training_df = build_customer_features(orders, cutoff - horizon, horizon)
    stages = [
        FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=256),
        LogisticRegression(regParam=0.001, maxIter=20, weightCol="weight"),
    ]
    return fit(
        stages,
        materialize(
            training_df.selectExpr(*FEATURES, "double(actual_repeat) AS label")
        ),
    )


def score_repeat(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each customer's predicted `repeat_probability` alongside the actual outcome."""
    probability = positive_probability().alias("repeat_probability")
    return model.transform(features).select(
        "customer_unique_id", "prior_order_count", probability, "actual_repeat"
    )
