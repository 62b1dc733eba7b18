"""Score documents with a context-mixing model trained on the corpus, and with a unigram baseline.

1. Blocks of documents are encoded as their distinct units (see `units`), which are counted over the corpus.
2. The unit counts are sorted and split into pages. This table is the model: it grows with the corpus, but a task
   holds only one page at a time. Only the counts for the shortest contexts are sent to every task.
3. Training tokens are hash-partitioned into a sequence of batches. The mixer predicts each batch and then trains
   on it; the last batch fits its probability map. Scores are therefore independent of input partitioning.
4. Each unit's cost in bits is computed once, joined back to the blocks, and summed per document.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import (
    parse_arrow_schema,
    blocks,
    encode,
    flat_map,
    map_batches,
    build_record_batch,
    release_memory,
    slice_by_bytes,
    text_or_empty,
)
from ordermart.llm.contexts import LINE_BITS, LINE_WIDTH, EventPage, build_logit_table
from ordermart.llm.mixing import ERROR_CELLS, OUTCOME_CELLS, Mixer
from ordermart.llm.texts import (
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    segment_sums,
)
from ordermart.llm.units import (
    build_token_bodies,
    pack_token_ends,
    build_boundary_units,
    find_token_boundaries,
    build_continuation_units,
)
from ordermart.operators.frames import skew_safe_join
from ordermart.scratch import materialize

END_TOKEN = b"\n"
SMOOTHING = 0.1
BLOCK_BYTES = 32 << 20
PAGE_BYTES = 128 << 10
EVENTS_PER_BATCH = 1024
UNITS_PER_BATCH = 50_000
TOKENS_PER_BATCH = 100_000
CELLS_AT_ONCE = 100_000
# Cumulative fraction of the training tokens that the mixer has seen after each batch.
TRAINING_SCHEDULE = (0, 0.02, 0.06, 0.14, 0.3, 0.6)


def _serialize_arrays(columns: dict[str, pa.Array | np.ndarray]) -> bytes:
    """Serialize arrays of different lengths into one compressed Arrow IPC stream."""
    row = pa.record_batch(
        {
            name: to_list_array(values, [0, len(values)])
            for name, values in columns.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
        writer.write_batch(row)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(buffer: pa.Buffer) -> dict[str, pa.Array]:
    row = pa.ipc.open_stream(
        buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: row[name].flatten() for name in row.schema.names}


def _to_byte_planes(numbers: np.ndarray) -> np.ndarray:
    """Byte-shuffle `numbers`, grouping bytes of equal significance to improve compression."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.ravel()


def _from_byte_planes(planes: pa.Array, dtype: type) -> np.ndarray:
    return (
        planes.to_numpy()
        .reshape(np.dtype(dtype).itemsize, -1)
        .T.copy()
        .view(dtype)
        .ravel()
    )


def _iter_document_batches(doc_lengths: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield the row slice and token slice of each document batch of about `TOKENS_PER_BATCH` tokens."""
    offsets = sizes_to_offsets(doc_lengths)
    batch_starts = np.flatnonzero(np.diff(offsets[:-1] // TOKENS_PER_BATCH, prepend=-1))
    return (
        (slice(start, end), slice(offsets[start], offsets[end]))
        for start, end in pairwise([*batch_starts, len(doc_lengths)])
    )


def _sum_by_document(
    values: np.ndarray,
    codes: np.ndarray,
    doc_lengths: np.ndarray,
    dtype: type = np.int64,
) -> np.ndarray:
    """Sum `values[codes]` per document, in batches to avoid materializing a value for every token at once."""
    sums = [
        segment_sums(values[codes[tokens]], sizes_to_offsets(doc_lengths[rows]), dtype)
        for rows, tokens in _iter_document_batches(doc_lengths)
    ]
    return np.concatenate(sums)


def _count_training_codes(
    codes: np.ndarray, doc_lengths: np.ndarray, is_training: np.ndarray, n_codes: int
) -> np.ndarray:
    """Count the occurrences of each of the `n_codes` distinct codes in the training documents."""
    counts = np.zeros(n_codes, np.int64)
    for rows, tokens in _iter_document_batches(doc_lengths):
        np.add.at(
            counts, codes[tokens][np.repeat(is_training[rows], doc_lengths[rows])], 1
        )
    return counts


def _dictionary_encode_tokens(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary of `texts`, each token's index into it, and the token count of each text."""
    words, word_counts = zip(
        *(
            TextBuffer(texts[rows], lower=True).words()
            for rows in slice_by_bytes(texts)
        ),
        strict=True,
    )
    vocabulary, codes = encode([pa.array([END_TOKEN]), *words])
    del words
    release_memory()
    word_counts = np.concatenate(word_counts)
    return (
        vocabulary,
        np.insert(codes[1:], sizes_to_offsets(word_counts)[1:], 0),
        word_counts + 1,
    )


def _encode_block(docs: pa.RecordBatch) -> tuple[bytes, pa.Array, np.ndarray]:
    """Return the encoded documents, their body, continuation and boundary units, and each unit's training count."""
    vocabulary, codes, doc_lengths = _dictionary_encode_tokens(docs["text"])
    is_training = ~docs["held_out"].to_numpy(zero_copy_only=False)
    bodies = build_token_bodies(vocabulary)
    ends, (continuations, parent_codes) = pack_token_ends(
        bodies
    ), build_continuation_units(bodies)
    boundaries, boundary_codes = find_token_boundaries(ends, codes)
    token_counts = _count_training_codes(
        codes, doc_lengths, is_training, len(vocabulary)
    )
    counts = np.concatenate(
        [
            token_counts,
            token_counts[parent_codes],
            _count_training_codes(
                boundary_codes, doc_lengths, is_training, len(boundaries)
            ),
        ]
    )
    del boundary_codes
    release_memory()
    stream = {
        "doc_id": docs["doc_id"],
        "held_out": docs["held_out"],
        "n_tokens": doc_lengths,
        "n_bytes": _sum_by_document(
            pc.binary_length(bodies).to_numpy(), codes, doc_lengths
        ),
        "codes": _to_byte_planes(codes),
        "ends": _to_byte_planes(ends),
        "continued": parent_codes,
    }
    return (
        _serialize_arrays(stream),
        pa.concat_arrays([bodies, continuations, build_boundary_units(boundaries)]),
        counts,
    )


def _encode_documents(docs: DataFrame) -> DataFrame:
    """Encode each `block` as one `stream` row, plus one row per `unit` with its `slot` and training `count`."""
    schema = "block long, stream binary, slot int, unit binary, count long"
    arrow_schema = parse_arrow_schema(schema)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            blocks(batches, BLOCK_BYTES), start=TaskContext.get().partitionId() << 32
        ):
            release_memory()
            stream, units, counts = _encode_block(block)
            yield build_record_batch(
                [[block_id], [stream], [None], [None], [None]], arrow_schema
            )
            for slots in np.array_split(
                np.arange(len(units)), math.ceil(len(units) / UNITS_PER_BATCH)
            ):
                columns = [
                    np.full(len(slots), block_id),
                    pa.nulls(len(slots)),
                    slots,
                    units.take(slots),
                    counts[slots],
                ]
                yield build_record_batch(columns, arrow_schema)

    return materialize(map_batches(docs, encode_partition, schema))


def _make_page(units: pa.Array, counts: pa.Array) -> list:
    page = EventPage(units, counts.to_numpy())
    events = {
        "prefix": page.prefixes.view(np.int64),
        "following": page.following,
        "count": page.counts,
    }
    border = pa.record_batch(events).filter(page.on_border).to_struct_array()
    return [
        [_serialize_arrays({"unit": units, "count": counts})],
        to_list_array(border, [0, len(border)]),
    ]


def _build_pages(unit_counts: DataFrame) -> DataFrame:
    """Sort unit counts into pages and attach corpus-wide counts for prefixes that may span multiple pages."""
    schema = "units binary, border array<struct<prefix: long, following: int, count: double>>"
    pages = flat_map(
        unit_counts.orderBy("unit"), ["unit", "count"], _make_page, schema, PAGE_BYTES
    )
    pages = materialize(pages.withColumn("page", F.monotonically_increasing_id()))
    events = pages.select("page", F.inline("border"))
    totals = events.groupBy("prefix", "following").agg(F.sum("count").alias("count"))
    border_counts = skew_safe_join(
        events.select("page", "prefix").distinct(), totals, "prefix", "inner"
    )
    borders = border_counts.groupBy("page").agg(
        F.collect_list(F.struct("prefix", "following", "count")).alias("border")
    )
    return materialize(pages.drop("border").join(borders, "page", "left").drop("page"))


def _open(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, pa.Array], EventPage, pa.StructArray]]:
    for batch in batches:
        for row in range(len(batch)):
            columns = _deserialize_arrays(batch["units"][row].as_buffer())
            yield columns, EventPage(
                columns["unit"], columns["count"].to_numpy()
            ), batch["border"][row : row + 1].flatten()


def _sum_over_pages(
    pages: DataFrame,
    size: int,
    accumulate: Callable[[np.ndarray, EventPage, pa.StructArray], None],
) -> np.ndarray:
    """Sum each page's contribution into an array of length `size`, aggregating on the executors."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for _, page, border in _open(batches):
            accumulate(sums, page, border)
        for start in range(0, size, CELLS_AT_ONCE):
            cells = start + np.flatnonzero(sums[start : start + CELLS_AT_ONCE])
            yield pa.record_batch(
                {"cell": cells.astype(np.int32), "value": sums[cells]}
            )

    totals = (
        map_batches(pages, sum_partition, "cell int, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), size)


def _train_mixer(pages: DataFrame, short_table: np.ndarray) -> Mixer:
    def aggregate_batch(
        start: float, end: float, compute_stats: Callable[..., np.ndarray], size: int
    ) -> np.ndarray:
        def accumulate(
            sums: np.ndarray, page: EventPage, border: pa.StructArray
        ) -> None:
            counts = page.batch_counts(border, start, end)
            event_batches = _batch_events(np.flatnonzero(counts))
            for events, decisions in zip(
                event_batches,
                page.decisions(short_table, border, event_batches, True),
                strict=True,
            ):
                sums += compute_stats(*decisions, np.tile(counts[events], 8)).ravel()

        return _sum_over_pages(pages, size, accumulate)

    mixer = Mixer.untrained()
    for start, end in pairwise(TRAINING_SCHEDULE):
        mixer = mixer.stepped(aggregate_batch(start, end, mixer.errors, ERROR_CELLS))
    return mixer.refined(
        aggregate_batch(TRAINING_SCHEDULE[-1], 1, mixer.outcomes, OUTCOME_CELLS)
    )


def _batch_events(events: np.ndarray) -> list[np.ndarray]:
    return [
        events[start : start + EVENTS_PER_BATCH]
        for start in range(0, len(events), EVENTS_PER_BATCH)
    ]


def _compute_unit_costs(
    short_table: np.ndarray, mixer: Mixer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns, page, border in _open(batches):
        costs = np.zeros(len(page.counts))
        event_batches = _batch_events(np.arange(len(page.counts)))
        for events, decisions in zip(
            event_batches,
            page.decisions(short_table, border, event_batches, False),
            strict=True,
        ):
            costs[events] = mixer.cost(*decisions).reshape(8, -1).sum(axis=0)
        yield pa.record_batch(
            {**columns, "bits": page.per_unit(costs).astype(np.float32)}
        )


def _score_block(train_tokens: int, vocabulary_size: int, rows: pa.Table) -> pa.Table:
    """Score the documents in one block by summing their unit costs."""
    stream = _deserialize_arrays(rows["stream"].drop_null()[0].as_buffer())
    unit_costs = rows.drop_columns("stream").drop_null()
    counts = np.zeros(len(unit_costs), np.int64)
    bits = np.zeros(len(unit_costs))
    counts[unit_costs["slot"].to_numpy()], bits[unit_costs["slot"].to_numpy()] = (
        unit_costs["count"],
        unit_costs["bits"],
    )
    codes = _from_byte_planes(stream.pop("codes"), np.int32)
    ends = _from_byte_planes(stream.pop("ends"), np.uint64)
    doc_lengths = stream["n_tokens"].to_numpy()
    parent_codes = stream["continued"].to_numpy()
    del unit_costs
    release_memory()
    body_bits, continuation_bits, boundary_bits = np.split(
        bits, [len(ends), len(ends) + len(parent_codes)]
    )
    np.add.at(body_bits, parent_codes, continuation_bits)
    total_bits = _sum_by_document(body_bits, codes, doc_lengths, np.float64)
    total_bits += _sum_by_document(
        boundary_bits, find_token_boundaries(ends, codes)[1], doc_lengths, np.float64
    )
    release_memory()
    unigram_log_probs = np.log10(
        (counts + SMOOTHING) / (train_tokens + SMOOTHING * (vocabulary_size + 1))
    )
    return pa.table(
        {
            **{name: stream[name] for name in ("doc_id", "held_out", "n_tokens")},
            "n_known": _sum_by_document(counts > 0, codes, doc_lengths),
            "train_tokens": np.full(len(total_bits), train_tokens),
            "base_score": _sum_by_document(
                unigram_log_probs, codes, doc_lengths, np.float64
            ),
            "score": -math.log10(2) * total_bits,
            "bits_per_byte": total_bits / stream["n_bytes"].to_numpy(),
        }
    )


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on documents where `held_out` is false, then score all documents. Null counts as held out.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended, so null or empty text
    consists of that token alone. Duplicate rows are kept for both training and scoring.

    Returns `doc_id`; `held_out`; `n_tokens`; `n_known`, the number of those tokens seen in training;
    `train_tokens`; `base_score`, the log10 probability under a unigram model with add-0.1 smoothing; `score`, the
    log10 probability under the mixing model; and that model's `bits_per_byte`, counting one terminator byte per
    token. With no training data, `bits_per_byte` is 8.
    """
    prepared = docs.select(
        "doc_id",
        F.nvl(held_out, F.lit(True)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    encoded = _encode_documents(prepared)
    units = encoded.filter("slot IS NOT NULL")
    streams = encoded.filter("stream IS NOT NULL").select("block", "stream")
    unit_counts = materialize(units.groupBy("unit").agg(F.sum("count").alias("count")))
    seen_tokens = unit_counts.filter("count > 0 AND NOT startswith(unit, X'20')")
    train_tokens, vocabulary_size = seen_tokens.selectExpr(
        "nvl(sum(count), 0)", "count(*)"
    ).first()

    pages = _build_pages(unit_counts)
    short_counts = _sum_over_pages(
        pages,
        LINE_WIDTH << LINE_BITS,
        lambda sums, page, _: page.add_short_counts(sums),
    )
    short_counts = short_counts.astype(np.float32).reshape(-1, LINE_WIDTH)
    mixer = _train_mixer(pages, build_logit_table(short_counts, leave_one_out=True))
    compute_costs = partial(
        _compute_unit_costs, build_logit_table(short_counts, leave_one_out=False), mixer
    )
    unit_costs = map_batches(
        pages, compute_costs, "unit binary, count long, bits float"
    )

    units_with_costs = (
        units.select("block", "slot", "unit").join(unit_costs, "unit").drop("unit")
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double, bits_per_byte double"
    )
    by_block = units_with_costs.unionByName(streams, allowMissingColumns=True).groupBy(
        "block"
    )
    return by_block.applyInArrow(
        lambda rows: _score_block(train_tokens, vocabulary_size, rows), schema
    )
