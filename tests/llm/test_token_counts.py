"""Tests for token counts against greedy longest-match tokenization."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.token_counts import (
    UNKNOWN,
    WordPieceAutomaton,
    count_tokens,
    from_sentencepiece,
    from_word_pieces,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents

VOCABULARIES = st.sets(st.text("abé", max_size=4).map(str.encode), max_size=14)


def greedy_count(
    word: bytes, initial_pieces: set[bytes], continuation_pieces: set[bytes]
) -> int:
    count, candidates = 0, initial_pieces
    while word:
        if not (
            match_lengths := [
                len(piece) for piece in candidates if word.startswith(piece)
            ]
        ):
            return UNKNOWN
        word, count, candidates = (
            word[max(match_lengths) :],
            count + 1,
            continuation_pieces - {b""},
        )
    return count


@settings(max_examples=500, deadline=None)
@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("abé", max_size=9).map(str.encode), max_size=20),
)
def test_automaton_matches_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    automaton = WordPieceAutomaton(initial_pieces, continuation_pieces)
    for word in words:
        assert automaton.count(word) == greedy_count(
            word, initial_pieces, continuation_pieces
        )


def test_handles_edge_case_texts_and_conflicting_columns(spark):
    automaton = from_word_pieces(
        ["a", "x", "##x", "##xx", "sa", "##me", "text", "##.", "very"]
    )
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_TEXTS, "n_tokens", "computed"), automaton
    )
    assert counts_df.columns == [
        "doc_id",
        "text",
        "n_tokens",
        "computed",
        "n_words",
        "n_unknown",
    ]
    assert collect_by_doc_id(counts_df, "n_words") == [
        len((text or "").split()) for text in EDGE_CASE_TEXTS
    ]
    assert collect_by_doc_id(counts_df, "n_tokens") == [
        0,
        0,
        0,
        1,
        4,
        4,
        8,
        35_001,
        100_000,
    ]
    assert collect_by_doc_id(counts_df, "n_unknown") == [0, 0, 0, 0, 1, 1, 8, 0, 20_000]
    assert count_tokens(documents(spark, []), automaton).collect() == []


def test_byte_fallback_handles_out_of_vocabulary_words(tokenizer_dir):
    automaton = from_sentencepiece(str(tokenizer_dir / "piece_bpe_32k.model"))
    assert automaton.count(b"the") == 1
    assert automaton.count("\U00013000".encode()) == 5
