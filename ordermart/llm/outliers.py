"""Adaptive quality filter that rejects documents whose statistics are outliers for their language and source.

Each group's centre and covariance are estimated from its subset with the minimum covariance determinant, following
Rousseeuw and Van Driessen's FAST-MCD (1999): try several initializations on a random sample of the group, then
refine the best with concentration steps over all its rows. Each step only needs sums per distance bin, so it scales
to groups of any size.
"""

import math
from functools import partial, reduce
from itertools import combinations_with_replacement
from operator import add
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.logistic import draw
from ordermart.llm.text_statistics import STATISTICS, with_text_statistics
from ordermart.operators.frames import broadcast_if_small, skew_safe_join, union_all
from ordermart.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Maps each feature expression to its minimum standard deviation. Most texts have no symbols, digits or
# repeats, so without these floors the covariance would be singular and a single digit would be an outlier.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_punctuation / word_chars)": 0.05,
    "sqrt(n_capitals / word_chars)": 0.07,
    "sqrt(n_digits / word_chars)": 0.12,
    "sqrt(n_dup_lines / n_lines)": 0.17,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
NUM_FEATURES = len(FEATURES)
COVARIANCE_FLOOR = np.diag(np.square(list(FEATURES.values())))
FEATURE_PAIRS = list(combinations_with_replacement(range(NUM_FEATURES), 2))
BINS_PER_DOUBLING = 16
# An estimate has converged when its log determinant decreases by less than this.
TOLERANCE = 0.001
ESTIMATE_SCHEMA = "group string, centre array<double>, whitening array<double>, log_det double, settled boolean"
# An estimate takes about 600 bytes.
MAX_BROADCAST_ESTIMATES = 50_000


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _consistency_factor(support: float) -> float:
    """Return the ratio of a normal distribution's variance to that of its central `support` fraction."""
    variance = 2 / (9 * (NUM_FEATURES + 2))
    cube_root = (chi_squared_quantile(support, NUM_FEATURES) / (NUM_FEATURES + 2)) ** (
        1 / 3
    )
    return support / NormalDist(1 - variance, math.sqrt(variance)).cdf(cube_root)


def _build_estimate(
    centre: np.ndarray, covariance: np.ndarray, support: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log determinant, centre and triangular whitening matrix for the corrected covariance."""
    cholesky_factor = np.linalg.cholesky(
        _consistency_factor(support) * covariance + COVARIANCE_FLOOR
    )
    return (
        2 * np.log(cholesky_factor.diagonal()).sum(),
        centre,
        np.linalg.inv(cholesky_factor),
    )


def fit_min_covariance_determinant(
    points: np.ndarray, support: float, num_starts: int = 8
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the best MCD estimate for in-memory points, initializing from the median and small random subsets."""
    rng = np.random.default_rng(0)
    support_size = math.ceil(support * len(points))

    def run_concentration_steps(
        subset: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        best = (
            math.inf,
            *_build_estimate(subset.mean(axis=0), np.cov(subset.T, bias=True), support)[
                1:
            ],
        )
        while True:
            distances = np.square((points - best[1]) @ best[2].T).sum(axis=1)
            subset = points[np.argsort(distances, kind="stable")[:support_size]]
            candidate = _build_estimate(
                subset.mean(axis=0), np.cov(subset.T, bias=True), support
            )
            if candidate[0] >= best[0]:
                return best
            best = candidate

    initial_subsets = [
        np.median(points, axis=0, keepdims=True),
        *(rng.choice(points, NUM_FEATURES + 1) for _ in range(num_starts)),
    ]
    return min(
        map(run_concentration_steps, initial_subsets), key=lambda estimate: estimate[0]
    )


def _estimate_to_table(
    group: str, estimate: tuple[float, np.ndarray, np.ndarray], converged: bool
) -> pa.Table:
    log_det, centre, whitening = estimate
    row = {
        "group": group,
        "centre": centre,
        "whitening": whitening.ravel(),
        "log_det": log_det,
        "settled": converged,
    }
    return pa.Table.from_pylist([row])


def _start(support: float, start_rows: int, sample: pa.Table) -> pa.Table:
    is_full_group = sample["size"][0].as_py() <= start_rows
    points = np.column_stack([sample[f"x{i}"].to_numpy() for i in range(NUM_FEATURES)])
    points = np.repeat(
        points, sample["count"].to_numpy() if is_full_group else 1, axis=0
    )
    log_det, *params = fit_min_covariance_determinant(
        points[np.lexsort(points.T)], support
    )
    # A sample's determinant is biased low, so it can't be the baseline for the first step on the full group.
    return _estimate_to_table(
        sample["group"][0].as_py(),
        (log_det if is_full_group else math.inf, *params),
        is_full_group,
    )


def _concentration_step(support: float, bins: pa.Table) -> pa.Table:
    """Refit the estimate on the rows closest to the group's centre, weighting the boundary bin proportionally."""
    bins = bins.sort_by("bin")
    counts = bins["count"].to_numpy()
    support_size = math.ceil(support * counts.sum())
    bin_weights = np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
    means = bin_weights @ np.array(bins["sums"].to_pylist()) / support_size
    centre = means[:NUM_FEATURES]
    second_moments = np.zeros((NUM_FEATURES, NUM_FEATURES))
    second_moments[np.triu_indices(NUM_FEATURES)] = second_moments.T[
        np.triu_indices(NUM_FEATURES)
    ] = means[NUM_FEATURES:]
    estimate = _build_estimate(
        centre, second_moments - np.outer(centre, centre), support
    )
    return _estimate_to_table(
        bins["group"][0].as_py(),
        estimate,
        bool(estimate[0] > bins["log_det"][0].as_py() - TOLERANCE),
    )


def _squared_mahalanobis_distance() -> Column:
    whitened_exprs = (
        " + ".join(
            f"whitening[{i * NUM_FEATURES + j}] * (x{j} - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(NUM_FEATURES)
    )
    return reduce(add, (F.expr(f"pow({expr}, 2)") for expr in whitened_exprs))


def fit_robust_estimates(
    points: DataFrame, group_sizes: DataFrame, support: float, start_rows: int
) -> DataFrame:
    """Estimate the `centre` and `whitening` matrix of each `group` in `group_sizes`.

    `points` has the features `x0`, `x1`, ... and a `draw` that is uniform between 0 and 1. `group_sizes` has each
    group's `size` and `least_draw`. Initialization uses roughly the `start_rows` points with the lowest draws.
    """
    points_with_size = skew_safe_join(
        points, broadcast_if_small(group_sizes), "group", "inner"
    )
    sample = (
        points_with_size.filter(F.expr("(draw - least_draw) * size") < start_rows)
        .groupBy(points_with_size.columns)
        .count()
    )
    initial_estimates = sample.groupBy("group").applyInArrow(
        lambda table: _start(support, start_rows, table), ESTIMATE_SCHEMA
    )
    estimates = [materialize(initial_estimates)]
    moment_sums = F.array(
        *(F.sum(f"x{i}") for i in range(NUM_FEATURES)),
        *(F.expr(f"sum(x{i} * x{j})") for i, j in FEATURE_PAIRS),
    )
    while not (unconverged := estimates[-1].filter("NOT settled")).isEmpty():
        bins = (
            skew_safe_join(
                points,
                broadcast_if_small(unconverged, MAX_BROADCAST_ESTIMATES),
                "group",
                "inner",
            )
            .groupBy(
                "group",
                "log_det",
                F.floor(
                    BINS_PER_DOUBLING * F.log2(_squared_mahalanobis_distance() + 0.1)
                ).alias("bin"),
            )
            .agg(F.count("*").alias("count"), moment_sums.alias("sums"))
        )
        estimates.append(
            materialize(
                bins.groupBy("group").applyInArrow(
                    lambda table: _concentration_step(support, table), ESTIMATE_SCHEMA
                )
            )
        )
    return union_all(estimates).filter("settled").select("group", "centre", "whitening")


def reject_outliers(
    docs: DataFrame,
    support: float = 0.75,
    coverage: float = 0.999,
    min_group_size: int = 50,
    start_rows: int = 300,
) -> DataFrame:
    """Return each document's `doc_id`, `lang`, `source` and statistics, with `base_failed`, `distance` and `kept`.

    A document fails the base rules and is excluded from fitting and scoring if it has under 10 words (including null
    and empty texts) or over 20% of its words are in repeated windows. The rest are compared with the most concentrated
    `support` fraction of their `lang` and `source` group. Null is a valid group key, and duplicate rows each count.
    A document is kept if its Mahalanobis `distance` is within the `coverage` quantile for normally distributed data.

    A source with under `min_group_size` valid documents falls back to the estimate for its language. If the language
    also has too few, `distance` is null and the document is kept.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    columns = ["doc_id", "lang", "source", *STATISTICS]
    doc_stats = with_text_statistics(
        docs.select("doc_id", "lang", "source", "text")
    ).select(*columns)
    doc_stats = materialize(
        doc_stats.withColumns({"base_failed": base_failed, "draw": draw(*columns)})
    )
    features = {
        f"x{i}": F.expr(f"IF(base_failed, NULL, {feature})")
        for i, feature in enumerate(FEATURES)
    }
    to_group_key = partial(F.to_json, options={"ignoreNullFields": "false"})
    doc_features = doc_stats.withColumns(
        {
            **features,
            "own": to_group_key(F.struct("lang", "source")),
            "wide": to_group_key(F.struct("lang")),
        }
    )

    group_aggs = [F.expr("sum(size) AS size"), F.expr("min(least_draw) AS least_draw")]
    valid_docs = doc_features.filter("NOT base_failed")
    source_counts = (
        valid_docs.selectExpr("own", "wide", "1 AS size", "draw AS least_draw")
        .groupBy("own", "wide")
        .agg(*group_aggs)
    )
    source_counts = materialize(source_counts)
    is_large = F.col("size") >= min_group_size
    lang_counts = (
        source_counts.groupBy("wide")
        .agg(*group_aggs, F.bool_or(~is_large).alias("is_needed"))
        .filter("is_needed")
    )
    group_sizes = (
        source_counts.drop("wide")
        .union(lang_counts.drop("is_needed"))
        .filter(is_large)
        .withColumnRenamed("own", "group")
    )
    points = valid_docs.select(
        F.explode(F.array("own", "wide")).alias("group"), *features, "draw"
    )
    estimates = fit_robust_estimates(
        points, materialize(group_sizes), support, start_rows
    )

    large_sources = broadcast_if_small(
        source_counts.filter(is_large).select("own", "size")
    )
    docs_with_group = skew_safe_join(doc_features, large_sources, "own").withColumn(
        "group", F.expr("IF(size IS NULL, wide, own)")
    )
    docs_with_estimate = skew_safe_join(
        docs_with_group, broadcast_if_small(estimates, MAX_BROADCAST_ESTIMATES), "group"
    )
    max_distance = math.sqrt(chi_squared_quantile(coverage, NUM_FEATURES))
    return docs_with_estimate.select(
        *columns,
        "base_failed",
        F.sqrt(_squared_mahalanobis_distance()).alias("distance"),
    ).withColumn(
        "kept",
        ~F.col("base_failed")
        & F.coalesce(F.col("distance") <= max_distance, F.lit(True)),
    )
