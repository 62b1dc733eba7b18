"""Predict each product's category from its measurements, to impute missing categories and flag suspect ones.

The model is Gaussian naive Bayes on log-transformed measurements, with one pooled variance per feature. It is
cross-fitted: products are hashed into folds, and each fold is scored by a model trained on the other folds.
All fold models come from a single aggregation, and missing features don't contribute to the score.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.models.intermediate import CATEGORY
from ordermart.models.marts import PRODUCT_MEASURES
from ordermart.scratch import materialize

NUM_FOLDS = 10

# Approximate number of categories scored per scan. Limits the model data sent to each task to about 6 MB.
CATEGORIES_PER_BLOCK = 4_000

# Prior weight, as a pseudo-count of products, that shrinks each category's means toward the global means.
PRIOR_PRODUCTS = 0.25

MOMENTS = {
    "count": "count({0})",
    "sum": "coalesce(sum({0}), 0)",
    "squares": "coalesce(sum({0} * {0}), 0)",
}


def _prepare_examples(products: DataFrame, num_folds: int) -> DataFrame:
    # ln returns null for zero or negative measurements, so they are treated as missing.
    return products.selectExpr(
        "product_id",
        f"nullif({CATEGORY}, '') AS known_category",
        f"int(pmod(xxhash64(product_id), {num_folds})) AS fold",
        *[f"ln({measure}) AS {measure}" for measure in PRODUCT_MEASURES],
    )


def _compute_training_moments(examples: DataFrame, num_folds: int) -> DataFrame:
    """For each fold and category, compute the `products` count and each feature's `MOMENTS` over the other folds."""
    agg_exprs = {
        f"{stat}_{measure}": sql.format(measure)
        for stat, sql in MOMENTS.items()
        for measure in PRODUCT_MEASURES
    }
    agg_exprs["products"] = "count(*)"
    return (
        examples.where("known_category IS NOT NULL")
        .groupBy("known_category", "fold")
        .agg(*[F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()])
        .withColumn(
            "fold", F.expr(f"explode(array_remove(sequence(0, {num_folds - 1}), fold))")
        )
        .groupBy("known_category", "fold")
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in agg_exprs])
    )


def _compute_pooled_stats(
    moments: DataFrame,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the global feature means and pooled within-category variances for each fold."""
    mean = "sum(sum_{0}) / greatest(sum(count_{0}), 1)"
    variance = "(sum(squares_{0} - sum_{0} * sum_{0} / greatest(count_{0}, 1)) + 1) / (sum(count_{0}) + 1)"
    agg_exprs = [
        F.array(*[F.expr(sql.format(measure)) for measure in PRODUCT_MEASURES])
        for sql in (mean, variance)
    ]
    return {
        fold: tuple(np.array(stats))
        for fold, *stats in moments.groupBy("fold").agg(*agg_exprs).collect()
    }


def _build_linear_model(
    class_stats: pd.DataFrame, global_mean: np.ndarray, variance: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the class labels, log priors and weights.

    With pooled variances, scores are linear in the features and their non-null indicators.
    """
    count, total = (
        class_stats[[f"{stat}_{name}" for name in PRODUCT_MEASURES]].to_numpy()
        for stat in ("count", "sum")
    )
    mean = (total + PRIOR_PRODUCTS * global_mean) / (count + PRIOR_PRODUCTS)
    weights = np.hstack([mean / variance, -(mean**2) / (2 * variance)]).T
    return (
        class_stats.known_category.to_numpy(),
        np.log(class_stats.products.to_numpy()),
        weights,
    )


def _score_category_block(
    examples: DataFrame, models: dict[int, tuple[np.ndarray, ...]]
) -> DataFrame:
    """Update each product's best category so far, its `best` score and the log-sum-exp of `all` scores."""

    @F.pandas_udf("suggested_category string, best double, all double")
    def update_scores(batch: pd.DataFrame) -> pd.DataFrame:
        measures = batch[list(PRODUCT_MEASURES)].to_numpy(dtype=float)
        features = np.hstack([np.nan_to_num(measures), ~np.isnan(measures)])
        category, best, log_sum_exp = (
            batch[name].to_numpy(copy=True)
            for name in ("suggested_category", "best", "all")
        )
        for fold, (labels, log_priors, weights) in models.items():
            mask = batch.fold.to_numpy() == fold
            scores = features[mask] @ weights + log_priors
            block_max = scores.max(axis=1)
            category[mask] = np.where(
                block_max > best[mask], labels[scores.argmax(axis=1)], category[mask]
            )
            best[mask] = np.maximum(best[mask], block_max)
            log_sum_exp[mask] = np.logaddexp(
                log_sum_exp[mask],
                block_max + np.log(np.exp(scores - block_max[:, None]).sum(axis=1)),
            )
        return pd.DataFrame(
            {"suggested_category": category, "best": best, "all": log_sum_exp}
        )

    state_cols = ("suggested_category", "best", "all")
    updated = examples.withColumn(
        "state", update_scores(F.struct("fold", *PRODUCT_MEASURES, *state_cols))
    )
    return updated.select(*examples.drop(*state_cols).columns, "state.*")


def suggest_categories(products: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return the most likely known category and its probability for each staged product."""
    examples = _prepare_examples(products, num_folds)
    moments = materialize(_compute_training_moments(examples, num_folds))
    pooled_stats = _compute_pooled_stats(moments)
    num_blocks = math.ceil(moments.count() / num_folds / CATEGORIES_PER_BLOCK)
    neg_inf = F.lit(-math.inf)
    scored = examples.withColumns(
        {
            "suggested_category": F.lit(None).cast("string"),
            "best": neg_inf,
            "all": neg_inf,
        }
    )
    for block_index in range(num_blocks):
        block = (
            moments.where(
                f"pmod(xxhash64(known_category), {num_blocks}) = {block_index}"
            )
            .toArrow()
            .to_pandas()
        )
        by_fold = block.sort_values("known_category").groupby("fold")
        models = {
            fold: _build_linear_model(class_stats, *pooled_stats[fold])
            for fold, class_stats in by_fold
        }
        scored = _score_category_block(
            materialize(scored) if block_index else scored, models
        )
    confidence = "IF(suggested_category IS NULL, NULL, exp(best - `all`)) AS confidence"
    return scored.selectExpr(
        "product_id", "known_category", "suggested_category", confidence
    )
