"""Greedy WordPiece token counts in linear time (Song et al., "Fast WordPiece Tokenization", 2021).

Naive longest-match-first tokenization is quadratic in word length. Here each node of the vocabulary
trie stores what to do when the next byte doesn't match: how many pieces to pop, and which failure
link to follow. This avoids backtracking and never materializes the pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from eventlens.llm.batches import Columns, BatchMemoizer, with_text_columns
from eventlens.llm.ragged import reduce_segments

UNKNOWN = -1

_WORD_START, _PIECE_START = 0, 1
_NO_NODE = -1


class WordPieceAutomaton:
    """A vocabulary trie over UTF-8 bytes, with failure links.

    Args:
        initial: Pieces that can start a word. If it includes an empty piece, any piece can.
        continuing: Pieces that can follow another piece.
    """

    def __init__(self, initial: Iterable[bytes], continuing: Iterable[bytes]):
        self._children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial}
        terminal_nodes |= {
            self._insert(_PIECE_START, piece) for piece in continuing if piece
        }
        self._failure = [_NO_NODE] * len(self._children)
        self._popped = [0] * len(self._children)
        for node in terminal_nodes:
            self._failure[node], self._popped[node] = _PIECE_START, 1
        # All failure links point into the continuation trie, so build its links first.
        self._link_failures(_PIECE_START)
        self._link_failures(_WORD_START)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or ``UNKNOWN`` if greedy matching fails."""
        children = self._children
        failure = self._failure
        popped = self._popped
        node = _WORD_START if word else _PIECE_START
        n_pieces = 0
        for byte in word:
            while (child := children[node].get(byte)) is None:
                n_pieces += popped[node]
                if (node := failure[node]) == _NO_NODE:
                    return UNKNOWN
            node = child
        while node != _PIECE_START:
            n_pieces += popped[node]
            if (node := failure[node]) == _NO_NODE:
                return UNKNOWN
        return n_pieces

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link_failures(self, root: int) -> None:
        children = self._children
        failure = self._failure
        popped = self._popped
        queue = deque([root])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if failure[node] != _NO_NODE:
                    continue
                fallback = failure[parent]
                n_pieces = popped[parent]
                while fallback != _NO_NODE and byte not in children[fallback]:
                    fallback, n_pieces = failure[fallback], n_pieces + popped[fallback]
                if fallback != _NO_NODE:
                    failure[node], popped[node] = children[fallback][byte], n_pieces


def from_word_pieces(pieces: Iterable[str], marker: str = "##") -> WordPieceAutomaton:
    """Build an automaton from a vocabulary whose continuation pieces start with ``marker``."""
    pieces = [piece for piece in pieces if piece]
    return WordPieceAutomaton(
        (piece.encode() for piece in pieces),
        (
            piece.removeprefix(marker).encode()
            for piece in pieces
            if piece.startswith(marker)
        ),
    )


def from_sentencepiece(path: str) -> WordPieceAutomaton:
    """Build an automaton from a SentencePiece model, including its byte-fallback pieces.

    Counts come from greedy matching, which can differ from the model's own merges.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    initial, continuing = [], []
    for piece_id in range(model.get_piece_size()):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            continuing.append(bytes([int(piece.strip("<>"), 16)]))
        elif piece.startswith("▁"):
            initial.append(piece[1:].encode())
        elif not (model.is_control(piece_id) or model.is_unknown(piece_id)):
            continuing.append(piece.encode())
    return WordPieceAutomaton(initial, continuing)


def count_tokens(
    docs: DataFrame, automaton: WordPieceAutomaton, *, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, replacing columns with the same names.

    Words are split on whitespace, and neither texts nor words are truncated. A word that can't be
    tokenized counts as one unknown token. Null or blank text gets zero for all counts. Rows,
    including duplicates, are processed independently without a shuffle. Empty input produces empty
    output.
    """

    def count_pieces(words: pa.Array) -> pa.Array:
        return pa.array(
            map(automaton.count, words.cast(pa.binary()).to_pylist()), pa.int64()
        )

    count_pieces_cached = BatchMemoizer(count_pieces)

    def count_batch(texts: pa.Array) -> Columns:
        words = pc.utf8_split_whitespace(texts)
        n_pieces = count_pieces_cached(words.values).to_numpy()
        offsets = words.offsets.to_numpy()
        is_unknown = n_pieces == UNKNOWN
        per_word_counts = n_pieces != 0, np.where(is_unknown, 1, n_pieces), is_unknown
        return [
            reduce_segments(np.add, x.astype(np.int64), offsets)
            for x in per_word_counts
        ]

    schema = "n_words long, n_tokens long, n_unknown long"
    return with_text_columns(docs, text_column, schema, count_batch)
