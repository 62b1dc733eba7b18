"""Semi-supervised document quality classification using co-training (Blum and Mitchell, 1998).

Each document has two views: content (its words) and metadata (source, language, size and layout). In each
round both score every unlabelled document, and one view's confident predictions become pseudo-labels for the other.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import (
    column,
    release_memory,
    text_or_empty,
    with_kernel_columns,
)
from ordermart.llm.logistic import (
    FEATURE_BITS,
    LinearModel,
    bounded_sample,
    draw,
    build_feature_sets,
    fit_logistic,
    sigmoid,
)
from ordermart.llm.text_statistics import measure
from ordermart.llm.texts import (
    LETTER_OR_DIGIT,
    PUNCTUATION,
    Spans,
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    expand_group_indices,
    flatten,
    hash_spans,
    mix64,
)
from ordermart.operators.frames import skew_safe_join
from ordermart.scratch import materialize

OTHER_VIEW = {"content": "metadata", "metadata": "content"}
# Maps each target label column to the value required to keep a document.
DESIRED_LABELS = {"quality": 1, "toxic": 0}
CALIBRATION_SHARE = 0.2
PSEUDO_LABEL_WEIGHT = 0.2
L2_PENALTY = 0.3
# Training rows are processed in batches so that only their informative features are copied.
ROWS_PER_BATCH = 256
# Minimum G-test statistic for feature selection. The content view has many more features, so its threshold is higher.
MIN_EVIDENCE = {"content": 18.0, "metadata": 7.0}
# A stem is a prefix of a longer word, with a length in STEM_BYTES. It is recurring if it starts at least two
# of a document's words, and at least MIN_STEM_SHARE of them.
STEM_BYTES, MIN_STEM_SHARE = (4, 6), 0.004
STEM_HASH_BITS = 40


def _find_recurring_stems(words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of each stem that recurs within a document.

    Stems let rare inflections share a feature. Requiring recurrence filters out chance matches in long documents.
    """
    word_doc_idx = words.owners()
    lengths = words.ends - words.starts
    keys = []
    for stem_length in STEM_BYTES:
        word_idx = np.flatnonzero(lengths > stem_length)
        hashes = hash_spans(
            words.data, words.starts[word_idx], words.starts[word_idx] + stem_length
        )
        keys.append(
            word_doc_idx[word_idx] << STEM_HASH_BITS
            | (hashes >> (64 - STEM_HASH_BITS)).view(np.int64)
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    min_counts = np.maximum(2, MIN_STEM_SHARE * words.per_text())
    doc_idx, stems = np.divmod(
        unique_keys[counts >= min_counts[unique_keys >> STEM_HASH_BITS]],
        1 << STEM_HASH_BITS,
    )
    return doc_idx, mix64(stems)


def _extract_content_features(texts: pa.Array) -> pa.ListArray:
    """Build hashed features from each document's words, punctuation sequences and recurring stems."""
    buffer = TextBuffer(texts, lower=True)
    words = buffer.runs(LETTER_OR_DIGIT)
    punct = buffer.runs(PUNCTUATION)
    feature_groups = [
        (words.owners(), words.hashes()),
        (punct.owners(), punct.hashes()),
        _find_recurring_stems(words),
    ]
    doc_idx, hashes = map(np.concatenate, zip(*feature_groups, strict=True))
    return build_feature_sets(doc_idx, hashes, len(texts))


def _extract_metadata_features(texts: pa.Array, categories: pa.Array) -> pa.ListArray:
    """Build hashed features from each document's categories, size and layout."""
    words, characters, *char_class_counts, lines, repeated_lines, repeated_words = (
        measure(texts)
    )
    per_word = 1 / np.maximum(words, 1)
    per_line = 1 / np.maximum(lines, 1)
    ratios = [count / np.maximum(characters, 1) for count in char_class_counts]
    ratios += [repeated_lines * per_line, repeated_words * per_word]
    log_sizes = [
        np.log2(1 + words),
        np.log2(1 + words * per_line),
        4 * np.log2(1 + characters * per_word),
    ]
    bins = np.column_stack([*log_sizes, *(10 * np.sqrt(ratios))]).astype(np.int64)
    # Thermometer encoding: emit one feature per bin up to the metric's value, so adjacent bins share weights.
    flat_idx, bin_idx = expand_group_indices(bins.ravel())
    row, metric = np.divmod(flat_idx, bins.shape[1])
    hashes, offsets = flatten(categories)
    rows = np.concatenate([row, expand_group_indices(np.diff(offsets))[0]])
    codes = np.concatenate([metric << 32 | bin_idx, hashes])
    return build_feature_sets(rows, mix64(codes), len(texts))


def _views(texts: pa.Array, categories: pa.Array) -> list[pa.Array]:
    return [
        _extract_content_features(texts),
        _extract_metadata_features(texts, categories),
    ]


def _input_columns(categories: Sequence[str]) -> list[Column]:
    hashes = F.array(*(F.xxhash64(F.lit(name), column(name)) for name in categories))
    return [text_or_empty(), hashes.cast("array<long>")]


def _select_informative_features(
    batches: Sequence[pa.Array],
    labels: np.ndarray,
    train_mask: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of features whose G-test statistic against the label reaches `threshold` on `train_mask` rows."""
    positive_counts, total_counts = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for batch, start in zip(
        batches, sizes_to_offsets(list(map(len, batches))), strict=False
    ):
        feature_ids, offsets = flatten(batch)
        rows = slice(start, start + len(batch))
        for counts, row_mask in (
            (total_counts, train_mask[rows]),
            (positive_counts, train_mask[rows] & labels[rows]),
        ):
            np.add.at(
                counts, feature_ids[np.repeat(row_mask, np.diff(offsets))], np.int32(1)
            )
    candidates = np.flatnonzero(total_counts > 1)
    labels = labels[train_mask]

    def entropy(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
        return sum(
            sign * n * np.log(np.maximum(n, 1))
            for sign, n in ((1, total), (-1, ones), (-1, total - ones))
        )

    ones = positive_counts[candidates]
    total = total_counts[candidates]
    gain = (
        entropy(labels.sum(), len(labels))
        - entropy(ones, total)
        - entropy(labels.sum() - ones, len(labels) - total)
    )
    feature_mask = np.zeros(1 << FEATURE_BITS, np.bool_)
    feature_mask[candidates[2 * gain >= threshold]] = True
    return feature_mask


def _only(features: pa.Array, feature_mask: np.ndarray) -> pa.ListArray:
    feature_ids, offsets = flatten(features)
    selected_idx = np.flatnonzero(feature_mask[feature_ids])
    return to_list_array(
        feature_ids[selected_idx], np.searchsorted(selected_idx, offsets)
    )


def _fit_view(
    view: str, target: str, labelled: pa.Table, pseudo_labelled: Sequence[pa.Table]
) -> LinearModel:
    """Fit on ground-truth labels and the other view's pseudo-labels, then calibrate on held-out ground truth."""
    teacher_tables = [
        table.filter(
            (table["target"].to_numpy() == target)
            & (table["teacher"].to_numpy() == OTHER_VIEW[view])
        )
        for table in pseudo_labelled
    ]
    batches = [
        batch[view]
        for table in (labelled, *teacher_tables)
        for batch in table.to_batches(ROWS_PER_BATCH)
    ]
    labels = np.concatenate(
        [
            labelled[target].fill_null(False),
            *(table["label"] for table in teacher_tables),
        ]
    )
    has_label = labelled[target].is_valid().to_numpy()
    is_holdout = labelled["held_back"].to_numpy()
    weights = np.concatenate(
        [
            has_label & ~is_holdout,
            np.full(len(labels) - len(has_label), PSEUDO_LABEL_WEIGHT),
        ]
    )
    selected = _select_informative_features(
        batches, labels, weights > 0, MIN_EVIDENCE[view]
    )
    features = pa.chunked_array(
        [_only(batch, selected) for batch in batches], pa.list_(pa.int32())
    ).combine_chunks()
    holdout = np.flatnonzero(has_label & is_holdout)
    return fit_logistic(features, labels, weights, L2_PENALTY).calibrated(
        features.take(holdout), labels[holdout]
    )


def _collect_pseudo_labels(
    features_df: DataFrame,
    labelled_df: DataFrame,
    models: Mapping[tuple[str, str], LinearModel],
    confidence: float,
    limit: int,
    seed: int,
) -> pa.Table:
    """Score all documents and collect about `limit` high-confidence unlabelled ones per target, view and label.

    Predictions are discarded when both views are confident but disagree.
    """
    min_logit = math.log(confidence / (1 - confidence))
    other_view_idx = [
        list(models).index((target, OTHER_VIEW[view])) for target, view in models
    ]

    @F.arrow_udf("array<double>")
    def predict_logits(content: pa.Array, metadata: pa.Array) -> pa.Array:
        views = {"content": content, "metadata": metadata}
        logits = np.column_stack(
            [model.logits(views[view]) for (_, view), model in models.items()]
        )
        logits[
            (logits * logits[:, other_view_idx] < 0)
            & (np.abs(logits[:, other_view_idx]) >= min_logit)
        ] = 0
        return to_list_array(logits.ravel(), len(models) * np.arange(len(logits) + 1))

    scored_df = features_df.select(
        "key",
        F.posexplode(predict_logits("content", "metadata")).alias("model", "logit"),
    )
    confident_df = scored_df.filter(F.abs("logit") >= min_logit).selectExpr(
        "key", "model", "logit > 0 AS label"
    )
    confident_df = materialize(
        confident_df.distinct().join(labelled_df, "key", "left_anti")
    )
    # Small enough to broadcast: at most two rows per model.
    counts_df = F.broadcast(confident_df.groupBy("model", "label").count())
    sample_df = confident_df.join(counts_df, ["model", "label"]).filter(
        draw("key", F.lit(seed)) * F.col("count") < limit
    )
    target, teacher = (
        F.array(*map(F.lit, names))[F.col("model")]
        for names in zip(*models, strict=True)
    )
    pseudo_labels_df = F.broadcast(
        sample_df.select(
            "key", target.alias("target"), teacher.alias("teacher"), "label"
        )
    )
    training_df = features_df.join(pseudo_labels_df, "key").dropDuplicates(
        ["key", "target", "teacher"]
    )
    return training_df.toArrow().sort_by(
        [("key", "ascending"), ("teacher", "ascending")]
    )


class QualityClassifier(NamedTuple):
    """A calibrated model for each label and view, plus the prior log-odds of each label."""

    models: dict[tuple[str, str], LinearModel]
    priors: dict[str, float]
    wanted: Mapping[str, int]
    categories: Sequence[str]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `<label>_score` (each label's positive-class probability) and a `kept` flag, without a shuffle.

        A document is kept if every label's desired value has a probability of at least 0.5. Documents with null
        or empty text have no words and are scored on their metadata, where null is a separate category.
        """
        models = self.models
        priors = self.priors
        targets = dict(self.wanted)

        def score_batch(texts: pa.Array, categories: pa.Array) -> list[np.ndarray]:
            views = dict(zip(OTHER_VIEW, _views(texts, categories), strict=True))
            # Assume the views are independent given the label. Both logits include the prior, so subtract it once.
            logits = [
                sum(models[name, view].logits(views[view]) for view in views)
                - priors[name]
                for name in targets
            ]
            passes = [
                logit >= 0 if value else logit <= 0
                for logit, value in zip(logits, targets.values(), strict=True)
            ]
            return [*map(sigmoid, logits), np.all(passes, axis=0)]

        schema = ", ".join(
            [*(f"{name}_score double" for name in targets), "kept boolean"]
        )
        return with_kernel_columns(
            docs, _input_columns(self.categories), score_batch, schema
        )


def cotrain(
    docs: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, int] = DESIRED_LABELS,
    categories: Sequence[str] = ("lang", "source"),
    rounds: int = 2,
    confidence: float = 0.97,
    max_labelled: int = 12_000,
    pseudo_labels_per_round: int = 250,
) -> QualityClassifier:
    """Co-train a classifier from `labels`, which has `doc_id` and a 0/1 column for each key of `targets`.

    The models are fitted on at most `max_labelled` labelled documents. Each round adds about
    `pseudo_labels_per_round` pseudo-labels per label, view and class, sampled from predictions that reach `confidence`.

    Null labels are treated as unknown, and documents with a null id as unlabelled. Conflicting labels resolve to
    the undesired value. Only one document is used per labelled id, and duplicate rows count once. Without any
    labels, every score is 0.5.
    """
    features_df = with_kernel_columns(
        docs.select(
            "doc_id",
            *(
                col.alias(f"input_{i}")
                for i, col in enumerate(_input_columns(categories))
            ),
        ),
        ["input_0", "input_1"],
        _views,
        "content array<int>, metadata array<int>",
    )
    features_df = materialize(
        features_df.selectExpr(
            "doc_id", *OTHER_VIEW, "xxhash64(doc_id, content, metadata) AS key"
        )
    )
    aggs = [
        (F.min if value else F.max)(F.col(name).cast("int") != 0).alias(name)
        for name, value in targets.items()
    ]
    resolved_df = (
        labels.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(*aggs)
        .dropna("all", subset=list(targets))
    )
    matched_df = materialize(
        skew_safe_join(
            features_df.select("doc_id", "key"), resolved_df, "doc_id", "inner"
        ).distinct()
    )
    deduplicated_df = matched_df.groupBy("doc_id", *targets).agg(
        F.min("key").alias("key")
    )
    sample_df = bounded_sample(deduplicated_df, max_labelled, "doc_id").withColumn(
        "held_back", draw("doc_id", F.lit("calibration")) < CALIBRATION_SHARE
    )
    labelled = (
        features_df.drop("doc_id")
        .join(F.broadcast(sample_df), "key")
        .dropDuplicates(["key"])
    )
    labelled = labelled.toArrow().sort_by("doc_id")

    def fit_models(
        pseudo_labelled: Sequence[pa.Table],
    ) -> dict[tuple[str, str], LinearModel]:
        fitted = {
            (name, view): _fit_view(view, name, labelled, pseudo_labelled)
            for name in targets
            for view in OTHER_VIEW
        }
        release_memory()
        return fitted

    models, pseudo_labelled = fit_models([]), []
    for i in range(rounds):
        pseudo_labelled.append(
            _collect_pseudo_labels(
                features_df, matched_df, models, confidence, pseudo_labels_per_round, i
            )
        )
        models = fit_models(pseudo_labelled)
    counts = {
        name: np.bincount(
            labelled[name].drop_null().to_numpy().astype(int), minlength=2
        )
        + 1
        for name in targets
    }
    priors = {
        name: math.log(positives / negatives)
        for name, (negatives, positives) in counts.items()
    }
    return QualityClassifier(models, priors, targets, categories)
