"""Test WordPiece token counts against a greedy longest-match reference implementation."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm.queries import COUNTING_VOCABULARY, resolve_tokenizer_path
from ordermart.llm.wordpiece import WordPieceAutomaton, Vocabulary, count_tokens
from tests.llm.corpora import Writer, documents, with_edge_case_rows


def count_greedy_tokens(word: bytes, vocabulary: Vocabulary) -> int:
    count = start = 0
    while start < len(word):
        pieces = vocabulary.continuing if start else vocabulary.initial
        match_ends = [
            end
            for end in range(start + 1, min(start + 130, len(word)) + 1)
            if word[start:end] in pieces
        ]
        if not match_ends:
            return 0
        count, start = count + 1, match_ends[-1]
    return count


vocabularies = st.frozensets(
    st.text("abé", min_size=1, max_size=4).map(str.encode), max_size=14
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    vocabularies,
    vocabularies,
    st.lists(st.text("abé", min_size=1, max_size=12).map(str.encode), max_size=10),
    st.booleans(),
)
def test_automaton_matches_greedy_reference(initial, continuing, words, large_batch):
    vocabulary, words = Vocabulary(initial, continuing), words * (
        30 if large_batch else 1
    )
    counts = WordPieceAutomaton(vocabulary).piece_counts(pa.array(words, pa.binary()))
    assert counts.tolist() == [count_greedy_tokens(word, vocabulary) for word in words]


def test_unmatched_word_is_one_unknown_token_without_backtracking(spark):
    vocabulary = Vocabulary.of(
        ["a", "ab", "abcdx", "##b", "##bz", "##c", "##cdy", "##dz"]
    )
    counts_df = count_tokens(
        documents(spark, [(1, "ABCDZ abz a")]), vocabulary, lower=True
    )
    assert counts_df.select("n_words", "n_tokens", "n_unknown").first() == (
        3,
        3 + 1 + 1,
        1,
    )


def test_token_counts_with_real_vocabulary(spark):
    vocabulary = Vocabulary.read(resolve_tokenizer_path(COUNTING_VOCABULARY))
    generator = Writer()
    rows = with_edge_case_rows(generator.text() for _ in range(20))
    doc_words = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            sum(count_greedy_tokens(word, vocabulary) for word in words),
            0,
        )
        for doc_id, words in doc_words
    ]
    counts_df = count_tokens(documents(spark, rows), vocabulary).select(
        "doc_id", "n_words", "n_tokens", "n_unknown"
    )
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)
