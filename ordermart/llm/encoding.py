"""Batch text encoding with a `tokenizers` JSON definition, caching token IDs so each word is tokenized once."""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from ordermart.llm.batches import encode, slice_by_bytes
from ordermart.llm.texts import TextBuffer, to_list_array, sizes_to_offsets, flatten

WORDS_PER_CALL = 256
# A cached word takes about 40 bytes. The cache is cleared when it exceeds this many words.
MAX_CACHED_WORDS = 1_500_000
# Many tokenizers encode Latin letters with trailing punctuation as the lowercased word followed by the punctuation.
TRAILING_PUNCTUATION = ".,;:!?)%*#$&"
PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{TRAILING_PUNCTUATION}]*$"


class Encoder:
    """Produces the same IDs as the wrapped tokenizer, using fast paths only if the tokenizer supports them."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        # Words can be encoded independently if the tokenizer marks word boundaries in subwords and drops whitespace.
        has_word_markers = any(
            config["model"].get(key)
            for key in ("end_of_word_suffix", "continuing_subword_prefix")
        )
        self.by_word = has_word_markers and not len(self._ids(" \t\n\x0b\x0c\r"))
        probes = [
            (f"ÉtÉ{mark}{mark}", f"été {mark}{mark}") for mark in TRAILING_PUNCTUATION
        ]
        self.simplifies = all(
            np.array_equal(*map(self._ids, probe)) for probe in probes
        ) and all(token["content"][0] in "<[" for token in config["added_tokens"])
        if self.by_word:
            # Words never contain a newline, so it can delimit the words batched into one tokenizer call.
            self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._forget()

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _ask(self, words: pa.Array) -> pa.ListArray:
        batches = (
            words[start : start + WORDS_PER_CALL]
            for start in range(0, len(words) + 1, WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [
                self._ids(b"\n".join([*batch.to_pylist(), b""]).decode())
                for batch in batches
            ]
        )
        ends = np.flatnonzero(ids == self.tokenizer.token_to_id("\n"))
        return to_list_array(
            np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])
        )

    def _recall(self, unique_words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each unique word, tokenizing and caching any cache misses."""
        if len(self._known) > MAX_CACHED_WORDS:
            self._forget()
        matches = pc.index_in(self._known, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, unique_words.take(misses)])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._ask(unique_words.take(misses))]
        )
        return self._known_ids.take(cache_indices)

    def _word_ids(self, unique_words: pa.Array) -> pa.ListArray:
        if not self.simplifies:
            return self._recall(unique_words)
        words = unique_words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        normalized = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, TRAILING_PUNCTUATION)), words
        )
        punctuation = pc.if_else(
            is_plain,
            pc.utf8_ltrim(words, "".join(filter(str.isalpha, map(chr, range(256))))),
            "",
        )
        unique_parts, codes = encode(
            [normalized.cast(pa.binary()), punctuation.cast(pa.binary())]
        )
        ids, offsets = flatten(
            self._recall(unique_parts).take(codes.reshape(2, -1).T.ravel())
        )
        return to_list_array(ids, offsets[::2])

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token IDs and per-row offsets for each batch of texts."""
        row_slices = list(slice_by_bytes(texts))
        if not self.by_word:
            for row_slice in row_slices:
                ids = [self._ids(text) for text in texts[row_slice].to_pylist()]
                yield row_slice, np.concatenate(ids), sizes_to_offsets(
                    list(map(len, ids))
                )
            return
        words, word_counts = zip(
            *(TextBuffer(texts[row_slice]).words() for row_slice in row_slices),
            strict=True,
        )
        unique_words, codes = encode(words)
        word_ids = self._word_ids(unique_words)
        batch_offsets = sizes_to_offsets(list(map(len, words)))
        for row_slice, counts, start in zip(
            row_slices, word_counts, batch_offsets, strict=False
        ):
            ids, word_offsets = flatten(
                word_ids.take(codes[start : start + counts.sum()])
            )
            yield row_slice, ids, word_offsets[sizes_to_offsets(counts)]
