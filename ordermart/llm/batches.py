"""Apply vectorized kernels to a DataFrame's Arrow batches in slices of bounded text size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.llm.texts import sizes_to_offsets

# Sized so that the intermediate arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19

# The executor and its Python worker hold several copies of each batch, outside Spark's memory management.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20

# Takes one Arrow array per input column, and returns one array or list per output column.
Kernel = Callable[..., Sequence]


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of less than `slice_bytes`, excluding each slice's last text. No text is split."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    slice_starts = np.flatnonzero(np.diff(offsets // slice_bytes, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(texts)])
    )


def blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup batches that have a `text` column into blocks of approximately `size` bytes."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], min(size, SLICE_BYTES))
    ):
        buffer.append(chunk)
        if (buffered_bytes := buffered_bytes + chunk.nbytes) >= size:
            block = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield block
    if buffer:
        block, buffer = pa.concat_batches(buffer), []
        yield block


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Lower the session's maximum Arrow batch size, unless it has been configured explicitly."""
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory retained by the Arrow and NumPy allocators to the operating system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, releasing unused memory after each task because Python workers are reused."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    _limit_arrow_batch_size(df)
    return df.mapInArrow(process_partition, schema)


def parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def build_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _apply_kernel(
    kernel: Kernel, arrays: Sequence[pa.Array], schema: pa.Schema, size: int
) -> Iterator[pa.RecordBatch]:
    for row_slice in slice_by_bytes(arrays[0], size):
        yield build_record_batch(
            kernel(*(array[row_slice] for array in arrays)), schema
        )


def column(name: str) -> Column:
    """Return a column reference with `name` quoted, so dots are not parsed as nested field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def with_kernel_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    kernel: Kernel,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to `inputs`. The first input must be the text column."""
    output_schema = parse_arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def compute(*arrays: pa.Array) -> pa.Array:
        chunks = [
            batch.to_struct_array()
            for batch in _apply_kernel(kernel, arrays, output_schema, slice_bytes)
        ]
        return pa.chunked_array(chunks, pa.struct(output_schema)).combine_chunks()

    _limit_arrow_batch_size(df)
    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in output_schema.names
    ]
    # The generator blocks predicate pushdown, so filtering on an output column doesn't run the kernel twice.
    return df.select(*passthrough_cols, F.inline(F.array(compute(*inputs))))


def flat_map(
    df: DataFrame,
    inputs: Sequence[Column | str],
    kernel: Kernel,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to `inputs`, producing any number of rows. The first input must be the text column."""
    output_schema = parse_arrow_schema(schema)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _apply_kernel(kernel, batch.columns, output_schema, slice_bytes)

    input_names = [f"input_{i}" for i in range(len(inputs))]
    return map_batches(df.select(*inputs).toDF(*input_names), compute, schema)


def encode(chunks: Sequence[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode `chunks`, returning the distinct values and the dictionary index of each input value."""
    encoded = pa.chunked_array(chunks).dictionary_encode()
    if not len(encoded):
        return chunks[0], np.zeros(0, np.int32)
    return encoded.chunks[-1].dictionary, np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded.chunks]
    )
