"""Extract the main text of web pages by removing the boilerplate shared across each host's pages.

A host's pages are concatenated into one stream of tag and word tokens. A suffix array over the stream finds
long n-grams that occur on many distinct pages. Blocks covered by these n-grams are boilerplate, and the main
text is the span of unique blocks around the headline and the bulk of the text. A large host is split across
several suffix arrays, and the candidate n-grams from each are counted over all of its pages.
"""

import json
from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.batches import (
    SLICE_BYTES,
    Kernel,
    flat_map,
    text_or_empty,
    with_kernel_columns,
)
from ordermart.llm.layout import COMMON, EVERYWHERE, UNIQUE, select_main_text
from ordermart.llm.markup import Block, read_blocks
from ordermart.llm.suffix_array import (
    max_covering_count,
    count_pages_per_ngram,
    count_sharing_pages,
)
from ordermart.llm.texts import (
    TextBuffer,
    to_list_array,
    sizes_to_offsets,
    expand_group_indices,
    hash_windows,
    mix64,
    segment_sums,
)
from ordermart.operators.frames import broadcast_if_small, skew_safe_join
from ordermart.scratch import materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
MAX_COVERED_SHARE = 0.7
# Sketches keep one byte of each token hash to reduce shuffle size. A collision only adds an extra candidate.
SKETCH_DTYPE = np.uint8
# Each broadcast n-gram entry takes 32 bytes.
MAX_BROADCAST_RUNS = 1_000_000
# Up to this limit, each page gets all of its host's frequent n-grams. Above it, a page gets only those it contains.
MAX_HOST_LIST = 1_000


class BoilerplateThresholds(NamedTuple):
    """An n-gram of `min_tokens` is boilerplate if it occurs on at least `min_pages` and `min_share` of distinct pages.

    Inside article markup `min_article_share` applies instead, because articles quote one another.
    """

    min_tokens: int = 5
    min_pages: int = 2
    min_share: float = 0.1
    min_article_share: float = 0.75


def _digest(value: object) -> int:
    return xxhash.xxh3_64_intdigest(json.dumps(value)) - (1 << 63)


def _fingerprint_page(blocks: Sequence[Block]) -> tuple[int | None, int]:
    """Return the page's headline hash (None if absent) and a fallback hash for hosts whose headline never varies."""
    headline = [block.text for block in blocks if block.tag == "h1"]
    # A constant headline is the site name, unless it appears inside an article.
    has_article_headline = any(block.tag == "h1" and block.article for block in blocks)
    return _digest(headline) if headline else None, _digest(
        headline if has_article_headline else [block.text for block in blocks]
    )


def _assign_duplicate_groups(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a duplicate group ID for each page. Pages with the same headline or text count as duplicates."""
    fingerprints = list(map(_fingerprint_page, pages))
    headline_varies = len({headline for headline, _ in fingerprints} - {None}) > 1
    keys = [
        headline if headline_varies and headline is not None else fallback
        for headline, fallback in fingerprints
    ]
    return np.unique(keys, return_inverse=True)[1]


class _TokenizedPages(NamedTuple):
    """Token hashes, token counts for each block's markup and text, and page offsets for a batch of pages."""

    hashes: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def _tokenize_pages(pages: Sequence[Sequence[Block]]) -> _TokenizedPages:
    parts = [
        part
        for blocks in pages
        for block in blocks
        for part in (block.markup_before, block.text)
    ]
    words = TextBuffer(
        pc.replace_substring_regex(pa.array(parts, pa.large_string()), "[0-9]+", "0")
    ).runs()
    return _TokenizedPages(
        words.hashes(),
        words.per_text(),
        words.bounds[2 * sizes_to_offsets(list(map(len, pages)))],
    )


def _build_token_stream(
    hashes: np.ndarray, offsets: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the suffix array input: tokens, each token's duplicate group ID, and page separator positions."""
    ends = offsets[1:]
    page_indices = np.arange(len(group_ids))
    tokens = np.insert(
        hashes.astype(np.int64), ends, int(hashes.max(initial=0)) + 1 + page_indices
    )
    return tokens, np.repeat(group_ids, np.diff(offsets) + 1), ends + page_indices


def _select_main_texts(
    pages: Sequence[Sequence[Block]],
    tokens: _TokenizedPages,
    page_counts: np.ndarray,
    distinct: np.ndarray,
    repeats: BoilerplateThresholds,
) -> list[str]:
    """Select main texts, given how many of the host's `distinct` pages share an n-gram covering each token."""

    def boilerplate_mask(min_share: float, min_pages: int) -> np.ndarray:
        is_boilerplate = page_counts >= np.maximum(min_pages, min_share * distinct)
        return (
            segment_sums(is_boilerplate, sizes_to_offsets(tokens.sizes))
            > MAX_COVERED_SHARE * tokens.sizes
        )[1::2]

    is_common = boilerplate_mask(repeats.min_share, repeats.min_pages)
    is_sitewide = boilerplate_mask(repeats.min_article_share, repeats.min_pages + 1)
    frequency_levels = np.select(
        [is_sitewide, is_common], [EVERYWHERE, COMMON], UNIQUE
    ).tolist()
    block_offsets = sizes_to_offsets(list(map(len, pages)))
    spans = map(slice, block_offsets[:-1], block_offsets[1:])
    return [
        select_main_text(blocks, frequency_levels[span])
        for blocks, span in zip(pages, spans, strict=True)
    ]


def extract_host_texts(
    pages: Sequence[Sequence[Block]], repeats: BoilerplateThresholds
) -> list[str]:
    """Extract the main text of each page for a host whose pages fit in memory."""
    tokens = _tokenize_pages(pages)
    group_ids = _assign_duplicate_groups(pages)
    stream, token_groups, ends = _build_token_stream(
        np.unique(tokens.hashes, return_inverse=True)[1], tokens.bounds, group_ids
    )
    page_counts = np.delete(
        count_sharing_pages(stream, token_groups, repeats.min_tokens), ends
    )
    return _select_main_texts(pages, tokens, page_counts, group_ids.max() + 1, repeats)


def _parse_pages(htmls: pa.Array, *others: pa.Array) -> list:
    """Deduplicate and parse rows, returning `others`, copy counts, fingerprints, raw sizes and compressed blocks."""
    rows = list(
        zip(htmls.to_pylist(), *(column.to_pylist() for column in others), strict=True)
    )
    row_counts = Counter(rows)
    row_indices = {row: index for index, row in enumerate(rows)}
    pages = [read_blocks(row[0]) for row in row_counts]
    serialized = [json.dumps(blocks, ensure_ascii=False).encode() for blocks in pages]
    passthrough = (
        column.take([row_indices[row] for row in row_counts]) for column in others
    )
    compressed = [zstandard.compress(blocks, 1) for blocks in serialized]
    return [
        *passthrough,
        list(row_counts.values()),
        *zip(*map(_fingerprint_page, pages), strict=True),
        list(map(len, serialized)),
        compressed,
    ]


def _decompress_blocks(packed: pa.Array) -> list[list[Block]]:
    return [
        list(map(Block._make, json.loads(zstandard.decompress(page))))
        for page in packed.to_pylist()
    ]


def _map_by_uncompressed_size(
    kernel: Kernel, packed: pa.Array, *others: pa.Array
) -> list:
    """Apply `kernel` to pages batched by uncompressed size, bounding memory regardless of compression ratio."""
    offsets = sizes_to_offsets(
        list(map(zstandard.frame_content_size, packed.to_pylist()))
    )[:-1]
    splits = [
        *np.flatnonzero(np.diff(offsets // SLICE_BYTES, prepend=-1)).tolist(),
        len(packed),
    ]
    results = (
        kernel(_decompress_blocks(packed[rows]), *(column[rows] for column in others))
        for rows in map(slice, splits, splits[1:])
    )
    return [pa.concat_arrays(arrays) for arrays in zip(*results, strict=True)]


def _hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the page index, position within the page, and hash of every n-gram of `length` tokens."""
    page_indices, positions = expand_group_indices(
        np.maximum(np.diff(offsets) - length + 1, 0)
    )
    return (
        page_indices,
        positions,
        hash_windows(mix64(hashes), length).view(np.int64)[
            offsets[page_indices] + positions
        ],
    )


def _sketch_pages(pages: Sequence[Sequence[Block]]) -> list:
    hashes, _, offsets = _tokenize_pages(pages)
    return [
        pa.array(
            [
                sketch.tobytes()
                for sketch in np.split(hashes.astype(SKETCH_DTYPE), offsets[1:-1])
            ],
            pa.binary(),
        )
    ]


def _find_candidate_ngrams(length: int, group: pa.Table) -> pa.Table:
    """Return n-grams that meet this group's prorated page threshold. Every frequent n-gram does so in some group."""
    sketches = [
        np.frombuffer(sketch, SKETCH_DTYPE) for sketch in group["sketch"].to_pylist()
    ]
    hashes = np.concatenate(sketches)
    offsets = sizes_to_offsets(list(map(len, sketches)))
    stream, token_groups, ends = _build_token_stream(
        hashes, offsets, np.unique(group["class"].to_numpy(), return_inverse=True)[1]
    )
    page_indices, positions, ngrams = _hash_ngrams(hashes, offsets, length)
    counts = np.delete(count_pages_per_ngram(stream, token_groups, length), ends)[
        offsets[page_indices] + positions
    ]
    candidates = np.unique(
        ngrams[
            counts * group["variants"][0].as_py()
            >= group["needed"][0].as_py() * len(group)
        ]
    )
    return pa.table(
        {
            "host": np.full(len(candidates), group["host"][0].as_py(), np.int64),
            "proposal": candidates,
        }
    )


def _list_page_ngrams(length: int, pages: Sequence[Sequence[Block]]) -> list:
    """Return each page's n-grams in order, both as sketch hashes (to match candidates) and as full hashes."""
    hashes, _, offsets = _tokenize_pages(pages)
    ngram_offsets = sizes_to_offsets(np.maximum(np.diff(offsets) - length + 1, 0))
    return [
        to_list_array(_hash_ngrams(tokens, offsets, length)[2], ngram_offsets)
        for tokens in (hashes.astype(SKETCH_DTYPE), hashes)
    ]


def _extract_batch(
    repeats: BoilerplateThresholds,
    pages: Sequence[Sequence[Block]],
    distinct: pa.Array,
    shared: pa.Array,
) -> list:
    tokens = _tokenize_pages(pages)
    page_indices, positions, ngrams = _hash_ngrams(
        tokens.hashes, tokens.bounds, repeats.min_tokens
    )
    frequent_ngrams, counts = shared.flatten().flatten()
    salts = mix64(np.arange(len(pages))).view(np.int64)
    salted_keys = frequent_ngrams.to_numpy() + np.repeat(
        salts, pc.list_value_length(shared).fill_null(0).to_numpy()
    )
    ngram_counts = np.ones(len(tokens.hashes), np.int64)
    ngram_counts[tokens.bounds[page_indices] + positions] = counts.take(
        pc.index_in(ngrams + salts[page_indices], pa.array(salted_keys))
    ).fill_null(1)
    page_counts = max_covering_count(ngram_counts, repeats.min_tokens)
    distinct = np.repeat(distinct, np.diff(tokens.bounds))
    return [
        pa.array(
            _select_main_texts(pages, tokens, page_counts, distinct, repeats),
            pa.string(),
        )
    ]


def _host_hash() -> Column:
    return F.xxhash64(F.lower(F.regexp_extract(text_or_empty("url"), HOST_PATTERN, 1)))


def _deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Keep one row per `variant`, which identifies pages with the same host and blocks."""
    duplicates = (
        parsed.groupBy("variant")
        .agg(F.min("row").alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    joined = skew_safe_join(
        parsed, broadcast_if_small(materialize(duplicates.drop("rows"))), "variant"
    )
    return joined.filter("first IS NULL OR row = first").drop("first")


def _compute_host_stats(
    variants: DataFrame,
    repeats: BoilerplateThresholds,
    group_pages: int,
    group_bytes: int,
) -> DataFrame:
    """Compute each host's `variants`, `groups` and distinct `pages` counts, and its frequent n-gram threshold."""
    host_stats = variants.groupBy("host").agg(
        F.count("*").alias("variants"),
        F.ceil(
            F.greatest(F.count("*") / group_pages, F.sum("size") / group_bytes)
        ).alias("groups"),
        F.expr("nvl(min(headline) < max(headline), false) AS varies"),
        F.expr("count(DISTINCT nvl(headline, fallback)) AS headlines"),
        F.expr("count(DISTINCT fallback) AS fallbacks"),
    )
    page_count = F.expr("IF(varies, headlines, fallbacks)")
    min_share = min(repeats.min_share, repeats.min_article_share)
    threshold = F.greatest(F.lit(repeats.min_pages), F.ceil(page_count * min_share))
    return host_stats.select(
        "host",
        "variants",
        "groups",
        "varies",
        page_count.alias("pages"),
        threshold.alias("needed"),
    )


def _find_candidate_occurrences(variants: DataFrame, length: int) -> DataFrame:
    """Find candidate n-grams in each of a host's groups and return their occurrences across all its variants."""
    variants = variants.withColumn(
        "class", F.expr("IF(varies, nvl(headline, fallback), fallback)")
    )
    sketches = with_kernel_columns(
        variants,
        ["blocks"],
        partial(_map_by_uncompressed_size, _sketch_pages),
        "sketch binary",
    )
    bucketed = sketches.selectExpr(
        "host",
        "pmod(variant, groups) AS group",
        "class",
        "variants",
        "needed",
        "sketch",
    )
    candidates = materialize(
        bucketed.groupBy("host", "group").applyInArrow(
            lambda group: _find_candidate_ngrams(length, group),
            "host long, proposal long",
        )
    )
    schema = "proposal array<long>, run array<long>"
    with_ngrams = with_kernel_columns(
        variants,
        ["blocks"],
        partial(_map_by_uncompressed_size, partial(_list_page_ngrams, length)),
        schema,
    )
    page_columns = ["host", "variant", "class", "needed"]
    ngrams = with_ngrams.select(
        *page_columns, "run", F.posexplode("proposal").alias("place", "proposal")
    )
    ngrams = ngrams.selectExpr(*page_columns, "proposal", "run[place] AS run")
    occurrences = skew_safe_join(
        ngrams,
        broadcast_if_small(materialize(candidates.distinct())),
        ["host", "proposal"],
        "left_semi",
    )
    return occurrences.drop("proposal")


def _with_frequent_ngrams(parsed: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Add a `shared` array column with the page's frequent n-grams (`run`) and their page counts (`sharing`)."""
    counts = occurrences.groupBy("host", "run", "needed").agg(
        F.count_distinct("class").alias("sharing")
    )
    frequent = materialize(counts.filter("sharing >= needed").drop("needed"))
    large_hosts = broadcast_if_small(
        materialize(
            frequent.groupBy("host").count().filter(F.col("count") > MAX_HOST_LIST)
        )
    )
    by_host = skew_safe_join(frequent, large_hosts, "host", "left_anti").selectExpr(
        "host AS owner", "run", "sharing"
    )
    by_variant = skew_safe_join(
        skew_safe_join(occurrences, large_hosts, "host", "left_semi"),
        frequent,
        ["host", "run"],
        "inner",
    )
    entries = materialize(by_host.union(by_variant.select("variant", "run", "sharing")))
    lookup = entries.groupBy("owner").agg(
        F.collect_set(F.struct("run", "sharing")).alias("shared")
    )
    keyed_pages = skew_safe_join(parsed, large_hosts, "host").withColumn(
        "owner", F.expr("IF(count IS NULL, host, variant)")
    )
    return skew_safe_join(
        keyed_pages,
        F.broadcast(lookup) if entries.count() <= MAX_BROADCAST_RUNS else lookup,
        "owner",
    )


def extract_main_text(
    pages: DataFrame,
    repeats: BoilerplateThresholds = BoilerplateThresholds(),
    group_pages: int = 64,
    group_bytes: int = 16 << 20,
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each page's full `html`, one block per line.

    A host's deduplicated pages are hash-partitioned into groups of about `group_pages` pages or `group_bytes` of
    blocks. Each group's suffix array only generates candidate n-grams, which are then counted over the whole
    host, so group size does not affect the result.

    Null or empty HTML yields empty text. Pages whose `url` is null or has no host are treated as a single host.
    A host's only page is extracted using markup and layout alone. Duplicates of a page don't make its text
    boilerplate, and each duplicate input row produces an output row. If articles tie on size, the first is used.
    """
    schema = (
        f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, host long, copies int, "
        "headline long, fallback long, size long, blocks binary"
    )
    parsed = flat_map(
        pages,
        [text_or_empty("html"), "page_id", F.col("url").cast("string"), _host_hash()],
        _parse_pages,
        schema,
    )
    id_columns = {
        "variant": F.xxhash64("host", "blocks"),
        "row": F.monotonically_increasing_id(),
    }
    parsed = materialize(parsed.withColumns(id_columns))
    variants = _deduplicate_pages(parsed)
    host_stats = broadcast_if_small(
        materialize(_compute_host_stats(variants, repeats, group_pages, group_bytes))
    )
    occurrences = materialize(
        _find_candidate_occurrences(
            skew_safe_join(variants, host_stats, "host", "inner"), repeats.min_tokens
        )
    )
    with_ngrams = _with_frequent_ngrams(
        skew_safe_join(parsed, host_stats, "host", "inner"), occurrences
    )
    kernel = partial(_map_by_uncompressed_size, partial(_extract_batch, repeats))
    extracted = with_kernel_columns(
        with_ngrams, ["blocks", "pages", "shared"], kernel, "text string"
    )
    return extracted.select(
        "page_id", "url", "text", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("col")
