"""Topic-independent text statistics: word, character, line and repetition counts."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm.batches import text_or_empty, with_kernel_columns
from ordermart.llm.texts import (
    PUNCTUATION,
    WHITESPACE,
    TextBuffer,
    build_byte_mask_table,
    hash_windows,
    mix64,
    segment_sums,
)

# Every byte except whitespace and UTF-8 continuation bytes starts a code point within a word.
WORD_CHARACTER = build_byte_mask_table(
    set(range(256)) - set(WHITESPACE) - set(range(0x80, 0xC0))
)
SYMBOL = build_byte_mask_table(b"#*$%&|<>")
CAPITAL = build_byte_mask_table(string.ascii_uppercase.encode())
DIGIT = build_byte_mask_table(string.digits.encode())
WINDOW_WORDS = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_punctuation",
    "n_capitals",
    "n_digits",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def _repeated_ngram_mask(word_hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    ngram_hashes = hash_windows(word_hashes, WINDOW_WORDS)
    valid_starts = np.flatnonzero(
        text_idx[: len(ngram_hashes)] == text_idx[WINDOW_WORDS - 1 :]
    )
    keys = ngram_hashes[valid_starts] + mix64(text_idx[valid_starts])
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    mask = np.zeros(len(word_hashes), np.bool_)
    mask[
        valid_starts[order[np.concatenate([duplicates, duplicates + 1])], None]
        + np.arange(WINDOW_WORDS)
    ] = True
    return mask


def measure(texts: pa.Array) -> list[np.ndarray]:
    """Compute the `STATISTICS` for each text."""
    buffer = TextBuffer(texts)
    words = buffer.runs()
    lines, word_bounds = buffer.lines(words)
    non_blank = np.diff(word_bounds) > 0
    is_duplicate_line = non_blank.copy()
    is_duplicate_line[
        np.unique(lines.hashes() + mix64(lines.owners()), return_index=True)[1]
    ] = False
    return [
        words.per_text(),
        *(
            buffer.count(mask_table)
            for mask_table in (WORD_CHARACTER, SYMBOL, PUNCTUATION, CAPITAL, DIGIT)
        ),
        segment_sums(non_blank, lines.bounds),
        segment_sums(is_duplicate_line, lines.bounds),
        segment_sums(
            _repeated_ngram_mask(words.hashes(), words.owners()), words.bounds
        ),
    ]


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns to `docs`. All are 0 for null or empty text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_lines` counts non-blank
    lines, and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts the words
    covered by repeated 5-grams, including the first occurrence.
    """
    return with_kernel_columns(
        docs,
        [text_or_empty()],
        measure,
        ", ".join(f"{name} long" for name in STATISTICS),
    )
