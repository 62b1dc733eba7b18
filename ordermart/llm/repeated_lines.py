"""Deduplicate runs of lines or words across a corpus using winnowing (Schleimer et al., 2003).

A window is a run of lines or words of the minimum match length. Its fingerprint is the minimum hash of its lines
or word n-grams, so identical windows share a fingerprint. Adjacent windows that select the same position form a
segment. Duplicates of a whole segment are removed directly; individual windows are compared only when different
segments share a fingerprint. Identical runs are grouped rather than compared pairwise, so cost is linear in the
number of occurrences. Overlapping windows are merged to recover the full duplicate run.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import flat_map, text_or_empty, with_kernel_columns
from ordermart.llm.texts import (
    GOLDEN_RATIO,
    Spans,
    TextBuffer,
    sizes_to_offsets,
    expand_group_indices,
    mix64,
)
from ordermart.operators.frames import (
    broadcast_if_small,
    skew_safe_join,
    union_all,
    unique_column_name,
)
from ordermart.operators.keys import KeySet
from ordermart.scratch import materialize

# Units for a run's `first` and `last` indices within its text. Single lines must meet a minimum document frequency.
LINES, WORDS, SINGLE_LINES = 0, 1, 2
# A run is bit-packed into one integer: single-window flag, unit, `first`, `last`. Assumes under 2^30 words per text.
POSITION_BITS = 30
WINDOW_FLAG = 1 << 62
INVERSE_RATIO = np.uint64(pow(int(GOLDEN_RATIO), -1, 1 << 64))


def _document_key() -> Column:
    """Build a 128-bit hash key that distinguishes documents even when their IDs are null or duplicated."""
    return F.struct(
        *(
            F.xxhash64(F.lit(field), "doc_id", text_or_empty()).alias(field)
            for field in ("high", "low")
        )
    )


def _split_into_units(buffer: TextBuffer) -> tuple[Spans, Spans, Spans]:
    """Return the spans for each unit. Line spans exclude blank lines and leading or trailing whitespace."""
    words = buffer.runs()
    _, word_bounds = buffer.lines(words)
    non_blank = np.flatnonzero(np.diff(word_bounds))
    starts = words.starts[word_bounds[non_blank]]
    ends = words.ends[word_bounds[non_blank + 1] - 1]
    lines = Spans(buffer.data, starts, ends, np.searchsorted(starts, buffer.bounds))
    return lines, words, lines


def _make_run_hasher(
    spans: Spans, unit: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a rolling hash function that hashes each run from `first` to `last` in constant time."""
    powers, inverses = (
        np.cumprod(np.full(len(spans.starts), base))
        for base in (GOLDEN_RATIO, INVERSE_RATIO)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(spans.hashes() * powers)]
    )
    return lambda first, last: mix64(
        (prefix_sums[last + 1] - prefix_sums[first]) * inverses[first] + unit
    ).view(np.int64)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, comparing only the upper 32 bits."""
    keys = (hashes >> 32 << 32) | np.arange(len(hashes))
    current_width = 1
    while step := min(current_width, width - current_width):
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return keys & 0xFFFFFFFF


def _to_columns(parts: Sequence[tuple], doc_ids: pa.Array, keys: pa.Array) -> list:
    text_idx, *columns = map(np.concatenate, zip(*parts, strict=True))
    return [pc.take(doc_ids, text_idx), pc.take(keys, text_idx), *columns]


def _encode_run(
    unit: int, first: np.ndarray | int, last: np.ndarray | int
) -> np.ndarray:
    return (unit << 2 * POSITION_BITS) | (np.int64(first) << POSITION_BITS) | last


def _decode_runs(
    runs: pa.Array, unit: int, spans: Spans
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each run of the given `unit` into its text index and its first and last indices in `spans`."""
    text_idx = np.repeat(
        np.arange(len(runs)), pc.list_value_length(runs).fill_null(0).to_numpy()
    )
    units, positions = np.divmod(
        runs.flatten().to_numpy() & ~WINDOW_FLAG, 1 << 2 * POSITION_BITS
    )
    text_idx, (first, last) = text_idx[units == unit], np.divmod(
        positions[units == unit], 1 << POSITION_BITS
    )
    return text_idx, first + spans.bounds[text_idx], last + spans.bounds[text_idx]


def _iter_segments(widths: Sequence[int], texts: pa.Array) -> Iterator[tuple]:
    """For each unit in `widths`, yield its hasher and its segments' text indices, runs, endpoints and fingerprints."""
    for unit, (spans, width) in enumerate(
        zip(_split_into_units(TextBuffer(texts)), widths, strict=False)
    ):
        hash_runs = _make_run_hasher(spans, unit)
        span_text_idx = spans.owners()
        ngram_size = max(width // 3, 1) if unit == WORDS else 1
        starts = np.arange(len(span_text_idx) - ngram_size + 1)
        ngram_hashes = hash_runs(starts, starts + ngram_size - 1)
        min_idx = _sliding_argmin(ngram_hashes, width - ngram_size + 1)
        valid_starts = np.flatnonzero(
            span_text_idx[: len(min_idx)] == span_text_idx[width - 1 :]
        )
        first = valid_starts[np.diff(min_idx[valid_starts], prepend=-1) != 0]
        last = valid_starts[np.diff(min_idx[valid_starts], append=-1) != 0] + width - 1
        text_idx = span_text_idx[first]
        base = spans.bounds[span_text_idx[first]]
        yield hash_runs, text_idx, _encode_run(
            unit, first - base, last - base
        ), first, last, ngram_hashes[min_idx[first]]


def _list_segment_fingerprints(widths: Sequence[int], texts: pa.Array) -> list:
    """Return one row per segment with its single-line flag and fingerprint."""
    unit_fingerprints = [
        fingerprints for *_, fingerprints in _iter_segments(widths, texts)
    ]
    return [
        np.repeat(
            np.arange(len(unit_fingerprints)) == SINGLE_LINES,
            list(map(len, unit_fingerprints)),
        ),
        np.concatenate(unit_fingerprints),
    ]


def _winnow(
    widths: Sequence[int], texts: pa.Array, doc_ids: pa.Array, keys: pa.Array
) -> list:
    """Return one row per segment with its document ID and key, encoded run, content hash and fingerprint."""
    parts = [
        (text_idx, runs, hash_runs(first, last), fingerprints)
        for hash_runs, text_idx, runs, first, last, fingerprints in _iter_segments(
            widths, texts
        )
    ]
    return _to_columns(parts, doc_ids, keys)


def _list_window_hashes(
    widths: Sequence[int], texts: pa.Array, doc_ids: pa.Array, keys: pa.Array
) -> list:
    """Return one row per segment with its document ID and key, encoded run, encoded first window and window hashes."""
    parts, hashes = [], []
    for width, (hash_runs, text_idx, runs, first, last, _) in zip(
        widths, _iter_segments(widths, texts), strict=True
    ):
        counts = last - first + 2 - width
        segment_idx, window_idx = expand_group_indices(counts)
        starts = first[segment_idx] + window_idx
        hashes.append(hash_runs(starts, starts + width - 1))
        parts.append((text_idx, runs, (runs - counts + 1) | WINDOW_FLAG, counts))
    *columns, counts = _to_columns(parts, doc_ids, keys)
    return [
        *columns,
        pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(counts), pa.int32()), np.concatenate(hashes)
        ),
    ]


def _find_duplicate_keys(runs: DataFrame, key: str) -> KeySet:
    """Return the values of `key` that occur more than once in `runs`."""
    return _build_key_set(runs.groupBy(key).count().filter("count > 1").select(key))


def _build_key_set(keys: DataFrame) -> KeySet:
    keys = materialize(keys)
    return KeySet(keys, keys.count())


def _get_first_occurrences(runs: DataFrame, *keys: str) -> DataFrame:
    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", "document", "run"
    )
    return (
        runs.groupBy(*keys)
        .agg(F.min(sort_key).alias("earliest"))
        .select(*keys, "earliest.*")
    )


def _drop_rare_lines(segments: DataFrame, min_documents: float) -> DataFrame:
    """Drop `SINGLE_LINES` segments that occur in fewer than `min_documents` documents."""
    is_line = F.shiftright("run", 2 * POSITION_BITS) == SINGLE_LINES
    lines = segments.filter(is_line)
    doc_frequencies = (
        lines.select("content", "document").distinct().groupBy("content").count()
    )
    frequent_lines = materialize(
        doc_frequencies.filter(F.col("count") >= min_documents).select("content")
    )
    return union_all(
        [
            segments.filter(~is_line),
            skew_safe_join(
                lines, broadcast_if_small(frequent_lines), "content", "left_semi"
            ),
        ]
    )


def _find_duplicate_runs(
    docs: DataFrame, widths: Sequence[int], min_documents: float
) -> DataFrame:
    """Return, per `doc_id` and `document`, the `runs` that cover every window with an earlier occurrence."""
    keyed = docs.select(
        text_or_empty().alias("text"), "doc_id", _document_key().alias("document")
    )
    run_schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, document struct<high: long, low: long>, run long"

    # Most fingerprints are unique. Winnowing twice avoids materializing all segments (half the size of the text).
    fingerprints = flat_map(
        keyed,
        ["text"],
        partial(_list_segment_fingerprints, widths),
        "is_line boolean, fingerprint long",
    )
    meets_min_count = F.col("count") >= F.when(
        F.col("is_line"), max(min_documents, 2)
    ).otherwise(2)
    shared_fingerprints = _build_key_set(
        fingerprints.groupBy("is_line", "fingerprint")
        .count()
        .filter(meets_min_count)
        .select("fingerprint")
    )
    segments = flat_map(
        keyed,
        keyed.columns,
        partial(_winnow, widths),
        f"{run_schema}, content long, fingerprint long",
    )
    segments = _drop_rare_lines(
        materialize(shared_fingerprints.possible(segments)), min_documents
    )
    first_segments = materialize(
        _get_first_occurrences(segments, "fingerprint", "content").drop("content")
    )

    # A window's first occurrence is in the first occurrence of its segment, so later segments need no window check.
    ambiguous_segments = _build_key_set(
        _find_duplicate_keys(first_segments, "fingerprint")
        .possible(first_segments)
        .select("doc_id", "run")
    )
    candidate_docs = KeySet(
        ambiguous_segments.keys.select("doc_id"), ambiguous_segments.size
    ).possible(keyed)
    hash_segment_windows = partial(_list_window_hashes, widths[:SINGLE_LINES])
    window_hashes = flat_map(
        candidate_docs,
        keyed.columns,
        hash_segment_windows,
        f"{run_schema}, window long, hashes array<long>",
    )
    windows = ambiguous_segments.possible(window_hashes).select(
        "*", F.posexplode("hashes").alias("step", "content")
    )
    window_run = (
        F.col("window") + F.col("step").cast("long") * int(_encode_run(0, 1, 1))
    ).alias("run")
    windows = materialize(windows.select("doc_id", "document", window_run, "content"))
    windows = _find_duplicate_keys(windows, "content").possible(windows)

    # A unique run that passed the prefilters is its own first occurrence, so it is retained.
    occurrences = [
        runs.select("doc_id", "document", "run") for runs in (segments, windows)
    ]
    first_occurrences = [
        runs.selectExpr("doc_id", "document", "run AS kept")
        for runs in (first_segments, _get_first_occurrences(windows, "content"))
    ]
    duplicate_runs = F.array_except(F.collect_set("run"), F.collect_set("kept"))
    per_document = union_all([*occurrences, *first_occurrences]).groupBy(
        "doc_id", "document"
    )
    return per_document.agg(F.sort_array(duplicate_runs).alias("runs")).filter(
        "size(runs) > 0"
    )


def _merge_word_ranges(
    runs: pa.Array, units: Sequence[Spans]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge `runs` into maximal word ranges and return each range's text index and first and last word indices."""
    words = units[WORDS]
    deltas = np.zeros(len(words.starts) + len(runs), np.int64)
    # Offsetting by the text index leaves a gap between texts, so ranges never merge across text boundaries.
    for unit, spans in enumerate(units):
        text_idx, first, last = _decode_runs(runs, unit, spans)
        np.add.at(
            deltas, np.searchsorted(words.starts, spans.starts[first]) + text_idx, 1
        )
        np.add.at(
            deltas, np.searchsorted(words.starts, spans.ends[last]) + text_idx, -1
        )
    starts, ends = (
        np.flatnonzero(np.diff(np.cumsum(deltas) > 0, prepend=False)).reshape(-1, 2).T
    )
    text_idx = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), starts, "right")
        - 1
    )
    return text_idx, starts - text_idx, ends - text_idx - 1


def _remove_spans(
    text: bytes, byte_ranges: Sequence[tuple[int, int]]
) -> tuple[str, list[dict], int]:
    """Remove `byte_ranges` and return the new text, each removal's line range and the count of fully removed lines."""
    parts = []
    runs = []
    n_removed_lines = 0
    cursor = 0
    line = -1
    prev_end = 0
    text, byte_ranges = b"\n" + text + b"\n", [
        (start + 1, end + 1) for start, end in byte_ranges
    ]
    for start, end in byte_ranges:
        first = line + text.count(b"\n", prev_end, start)
        line = first + text.count(b"\n", start, end)
        prev_end = end
        runs.append({"first": first, "last": line})
        left, right = start, end
        while text[left - 1 : left].isspace():
            left -= 1
        while text[right : right + 1].isspace():
            right += 1
        space_before, begins_line, indent = text[left:start].rpartition(b"\n")
        trailing, ends_line, space_after = text[end:right].partition(b"\n")
        n_removed_lines += max(line - first - 1 + len(begins_line) + len(ends_line), 0)
        # A partially removed line keeps its leading and trailing whitespace and is not merged with another line.
        if first < line:
            head = text[start : text.index(b"\n", start)]
            tail = text[text.rindex(b"\n", 0, end) + 1 : end]
            trailing = head.removeprefix(head.rstrip())
            indent = tail.removesuffix(tail.lstrip())
        separator = (
            (space_before if begins_line else trailing)
            + b"\n"
            + (space_after if ends_line else indent)
        )
        parts += [
            text[cursor:left],
            separator if ends_line or first < line else text[left:start],
        ]
        cursor = right
    return b"".join([*parts, text[cursor:]])[1:-1].decode(), runs, n_removed_lines


def _remove_runs(texts: pa.Array, runs: pa.Array) -> list:
    results = texts.to_pylist()
    removed_runs = [[] for _ in range(len(texts))]
    n_lines, n_words = np.zeros((2, len(texts)), np.int64)
    rows = np.flatnonzero(runs.is_valid())
    buffer = TextBuffer(texts.take(rows))
    units = _split_into_units(buffer)
    text_idx, first, last = _merge_word_ranges(runs.take(rows), units)
    np.add.at(n_words, rows[text_idx], last - first + 1)
    byte_ranges = (
        np.column_stack([units[WORDS].starts[first], units[WORDS].ends[last]])
        - buffer.bounds[text_idx, None]
    )
    bounds = np.searchsorted(text_idx, np.arange(len(rows) + 1))
    for row, start, end in zip(rows, bounds[:-1], bounds[1:], strict=True):
        results[row], removed_runs[row], n_lines[row] = _remove_spans(
            results[row].encode(), byte_ranges[start:end].tolist()
        )
    return [results, removed_runs, n_lines, n_words]


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50, min_documents: float = 10
) -> DataFrame:
    """Deduplicate runs of at least `min_lines` lines or `min_words` words in `text`, keeping the first occurrence.

    A line that occurs in at least `min_documents` documents is treated as boilerplate and deduplicated regardless
    of length. Pass `math.inf` to disable this.

    Occurrences are ordered by document ID, then by position. Lines are compared without leading or trailing
    whitespace. Word runs match regardless of spacing or wrapping and may start or end mid-line; the rest of the line
    is preserved. Blank lines are ignored when matching and are removed only when they fall between removed words.

    `removed_runs` lists the zero-based `(first, last)` line numbers of each removal. `n_removed_lines` counts
    fully removed lines, and `n_removed_words` counts all removed words.

    Text with no duplicate runs, including null, is unchanged. Different texts with the same ID are ordered by hash.
    Rows with the same ID and text count as one document: they get the same result and are not deduplicated
    against each other.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("a run must have at least one line and one word")
    duplicate_runs = materialize(
        _find_duplicate_runs(docs, (min_lines, min_words, 1), min_documents)
    )
    join_key = unique_column_name(docs, "document")
    runs_col = unique_column_name(docs, "cuts")
    # Only documents that may contain duplicate runs are shuffled for the join.
    affected_ids = KeySet(duplicate_runs.select("doc_id"), duplicate_runs.count())
    joined = skew_safe_join(
        affected_ids.possible(docs).withColumn(join_key, _document_key()),
        duplicate_runs.drop("doc_id").toDF(join_key, runs_col),
        join_key,
    )
    docs_with_runs = joined.drop(join_key).union(
        affected_ids.ruled_out(docs).withColumn(runs_col, F.lit(None))
    )
    count_fields = "n_removed_lines long, n_removed_words long"
    schema = f"text string, removed_runs array<struct<first: int, last: int>>, {count_fields}"
    return with_kernel_columns(
        docs_with_runs, [F.col("text").cast("string"), runs_col], _remove_runs, schema
    ).drop(runs_col)
