"""Detect PII without manual labels, using weak supervision (Ratner et al., 2016).

Three labelers vote on every candidate span. Expectation-maximisation estimates each labeler's reliability per
PII kind from their agreement across the corpus. The resulting probabilistic labels train a span classifier,
which also uses shape and context features that the labelers do not cover.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import flat_map, text_or_empty, with_kernel_columns
from ordermart.llm.labelers import (
    PII_DETECTORS,
    PII_KINDS,
    LABELERS,
    Candidate,
    find_candidates,
)
from ordermart.llm.logistic import (
    LinearModel,
    bounded_sample,
    draw,
    build_feature_sets,
    fit_logistic,
    sigmoid,
)
from ordermart.llm.texts import expand_group_indices
from ordermart.scratch import materialize

# Prior on labeler reliability, as pseudo-counts: 17 correct votes out of 20.
PRIOR_RIGHT, PRIOR_VOTES = 17, 20
MIN_RELIABILITY, MAX_RELIABILITY = 0.5, 0.995
# Log-odds that a candidate is PII when all labelers abstain.
ALL_ABSTAIN_LOGIT = -3.0
L2_PENALTY = 0.1
SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, probability: double, certain: boolean>>"


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when not abstaining, from vote patterns (1, 0 or -1) and their `counts`."""
    reliability = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    previous = 0
    while np.abs(reliability - previous).max() > 1e-6:
        posterior = sigmoid(votes @ np.log(reliability / (1 - reliability)))[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        estimate = (expected_correct + PRIOR_RIGHT) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliability, previous = (
            estimate.clip(MIN_RELIABILITY, MAX_RELIABILITY),
            reliability,
        )
    return reliability


def _vote_logits(
    reliabilities: np.ndarray, kinds: Iterable[str], votes: np.ndarray
) -> np.ndarray:
    reliability = reliabilities[[PII_KINDS.index(kind) for kind in kinds]]
    return np.where(
        votes.any(axis=1),
        (votes * np.log(reliability / (1 - reliability))).sum(axis=1),
        ALL_ABSTAIN_LOGIT,
    )


def _vote_matrix(votes: list) -> np.ndarray:
    return np.array(votes, np.int64).reshape(-1, len(LABELERS))


def _find_and_featurize_candidates(
    texts: pa.Array,
) -> tuple[list[int], list[Candidate], pa.ListArray]:
    """Find all candidate spans in `texts` and return their row indices, the candidates and their hashed features."""
    rows, candidates = [], []
    for detector in PII_DETECTORS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.trigger)
        ).to_pylist():
            candidates += find_candidates(detector, texts[row].as_py())
            rows += [row] * (len(candidates) - len(rows))
    hashes = np.array(
        [
            xxhash.xxh3_64_intdigest(name.encode())
            for candidate in candidates
            for name in candidate.features
        ],
        np.uint64,
    )
    candidate_idx = expand_group_indices(
        np.array([len(candidate.features) for candidate in candidates], np.int64)
    )[0]
    return rows, candidates, build_feature_sets(candidate_idx, hashes, len(candidates))


def _list_candidates(texts: pa.Array) -> list:
    _, candidates, features = _find_and_featurize_candidates(texts)
    return [
        [candidate.kind for candidate in candidates],
        [candidate.votes for candidate in candidates],
        features,
    ]


def _resolve_overlaps(spans: list[dict]) -> list[dict]:
    """Keep all `certain` spans, then greedily add non-overlapping spans by probability. Sort by kind and start."""
    covered = bytearray(max(span["end"] for span in spans))
    selected = []
    for span in sorted(
        spans,
        key=lambda span: (not span["certain"], -span["probability"], span["start"]),
    ):
        if span["certain"] or covered.find(1, span["start"], span["end"]) < 0:
            covered[span["start"] : span["end"]] = b"\x01" * (
                span["end"] - span["start"]
            )
            selected.append(span)
    return sorted(
        selected, key=lambda span: (PII_KINDS.index(span["kind"]), span["start"])
    )


class SpanModel(NamedTuple):
    """Labeler reliabilities for each of the `PII_KINDS`, and the classifier trained on the weighted votes."""

    reliabilities: np.ndarray
    classifier: LinearModel

    def find(self, docs: DataFrame, threshold: float = 0.6) -> DataFrame:
        """Add a `spans` column of `(kind, start, end, probability, certain)`, with end-exclusive code point offsets.

        Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are `certain`
        and always included. Other spans must reach `threshold` and not overlap a higher-ranked selected span;
        ties go to the earliest start. Null or empty text has no spans. Rows are processed independently,
        without a shuffle.
        """
        classifier = self.classifier

        def detect_spans(texts: pa.Array) -> list:
            rows, candidates, features = _find_and_featurize_candidates(texts)
            spans = [[] for _ in range(len(texts))]
            for row, candidate, probability in zip(
                rows,
                candidates,
                sigmoid(classifier.logits(features)).tolist(),
                strict=True,
            ):
                if candidate.certain or probability >= threshold:
                    spans[row].append(
                        {**candidate._asdict(), "probability": probability}
                    )
            return [[row_spans and _resolve_overlaps(row_spans) for row_spans in spans]]

        return with_kernel_columns(docs, [text_or_empty()], detect_spans, SPANS_SCHEMA)


def learn_span_model(docs: DataFrame, max_training_spans: int = 100_000) -> SpanModel:
    """Estimate reliabilities from all votes, and fit the classifier on at most `max_training_spans` distinct spans.

    Sampling is stratified, with an equal quota per kind and vote pattern, so rare patterns are represented.
    If there are no candidates, the model predicts a probability of 0.5 for every span.
    """
    schema = "kind string, votes array<int>, features array<int>"
    candidates = flat_map(docs, [text_or_empty()], _list_candidates, schema)
    candidate_counts = materialize(
        candidates.groupBy("kind", "votes", "features").count()
    )
    # At most 27 vote patterns per kind.
    patterns = candidate_counts.groupBy("kind", "votes").agg(
        F.sum("count").alias("total"), F.count("*").alias("variants")
    )
    patterns = materialize(patterns)
    pattern_rows = patterns.collect()
    reliabilities = np.stack(
        [
            estimate_reliabilities(
                _vote_matrix([row.votes for row in rows]),
                np.array([row.total for row in rows]),
            )
            for rows in (
                [row for row in pattern_rows if row.kind == kind] for kind in PII_KINDS
            )
        ]
    )
    within_quota = (
        draw("features", "kind") * F.col("variants") * len(pattern_rows)
        < max_training_spans
    )
    balanced = candidate_counts.join(F.broadcast(patterns), ["kind", "votes"]).filter(
        within_quota
    )
    sample = bounded_sample(balanced, max_training_spans, "features").toArrow()
    logits = _vote_logits(
        reliabilities,
        sample["kind"].to_pylist(),
        _vote_matrix(sample["votes"].to_pylist()),
    )
    classifier = fit_logistic(
        sample["features"].combine_chunks(),
        sigmoid(logits),
        np.ones(len(sample)),
        L2_PENALTY,
    )
    return SpanModel(reliabilities, classifier)


def _replace(texts: pa.Array, spans: pa.Array) -> list:
    results = texts.to_pylist()
    for row, row_spans in enumerate(spans.to_pylist()):
        if row_spans:
            parts, cursor = [], 0
            for span in sorted(row_spans, key=lambda span: span["start"]):
                if span["start"] >= cursor:
                    parts += [
                        results[row][cursor : span["start"]],
                        f"[{span['kind'].upper()}]",
                    ]
                cursor = max(cursor, span["end"])
            results[row] = "".join([*parts, results[row][cursor:]])
    return [results]


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of the `spans` in `text` with a placeholder such as `[EMAIL]`. Overlapping spans are merged."""
    return with_kernel_columns(
        docs, [F.col("text").cast("string"), "spans"], _replace, "text string"
    )
