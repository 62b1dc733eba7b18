"""Test that sequence packing preserves the tokenizer's ids exactly and needs little padding."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermart.llm.packing import SEQUENCE_BITS, BinTree, pack_sequences
from ordermart.llm.queries import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import Writer, documents, with_edge_case_rows


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10), max_size=80))
def test_bin_tree_matches_first_fit(sizes):
    tree, bin_loads = BinTree(10), [0] * len(sizes)
    for size in sizes:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + size <= 10
        )
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_round_trip(spark, name):
    generator = Writer()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    capacity = 256
    rows = with_edge_case_rows(
        [*(generator.text(1 + i % 9) for i in range(400)), "a " * (capacity - 1)]
    )
    chunks = pack_sequences(
        documents(spark, rows),
        resolve_tokenizer_path(name),
        1,
        capacity,
        pieces_per_group=250,
    ).collect()

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
    actual = Counter(
        (c.doc_id, c.start, c.doc_tokens, *np.frombuffer(c.token_ids, "<u4").tolist())
        for c in chunks
    )
    assert actual == expected

    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (chunk.offset, 4 * chunk.length) == (
            sequence_lengths[chunk.sequence_id],
            len(chunk.token_ids),
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == capacity
    assert sum(sequence_lengths.values()) > 0.96 * capacity * len(sequence_lengths)


def test_duplicate_rows_do_not_skew_groups(spark):
    docs_df = documents(spark, [(1, "the same row")] * 2_000)
    chunks = pack_sequences(
        docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), 1, pieces_per_group=100
    ).collect()
    group_sizes = Counter(chunk.sequence_id >> SEQUENCE_BITS for chunk in chunks)
    assert group_sizes.total() == 2_000 and max(group_sizes.values()) < 150
