"""Count the pieces of texts under a unigram vocabulary without building them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character of a word; one
pass of dynamic programming carries the best score and its number of pieces. Ties are settled as
the `tokenizers` library does: of equally good ways to reach a character, the one whose last piece
starts first stays. A word begins at every space, which is part of it as U+2581.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from llm.batches import add_text_columns

SPACE = "▁"
#: An unknown character scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose count a task remembers; the memory is emptied when it is full.
REMEMBERED = 1_000_000


def read_pieces(model: str) -> list[tuple[str, float]]:
    """The text pieces of a SentencePiece model file with their scores, without control and byte pieces."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    return [
        (pieces.id_to_piece(i), pieces.get_score(i))
        for i in range(pieces.get_piece_size())
        if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))
    ]


class PieceCounter(dict):
    """The number of pieces of each word asked for so far."""

    def __init__(self, pieces: tuple[tuple[str, float], ...]) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = self.count(word)
        return count

    def count(self, word: str) -> int:
        """Pieces on the best path; an unknown character counts its UTF-8 bytes."""
        scores, counts = [0.0], [0]
        at, best, pieces, single = 0, None, 0, False

        def close() -> None:
            """End the character at `at`: an unknown character competes if no piece is just that character."""
            nonlocal best, pieces
            if not single and (best is None or scores[at] + self.unknown > best):
                best, pieces = scores[at] + self.unknown, counts[at] + len(word[at].encode("utf-8", "surrogatepass"))
            scores.append(best)
            counts.append(pieces)

        for end, (length, score) in self.automaton.iter(word):  # the longest piece of each end comes first
            while at < end:
                close()
                at, best, single = at + 1, None, False
            before = end + 1 - length
            if best is None or scores[before] + score > best:
                best, pieces = scores[before] + score, counts[before] + 1
            single |= length == 1
        while at < len(word):
            close()
            at, best, single = at + 1, None, False
        return counts[len(word)]

    def text(self, text: str | None) -> int:
        """Pieces of a whole text; NULL and empty texts have none."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            del words[0]  # the text starts with a space, which needs no other
        return sum([self[SPACE + word] for word in words])


@lru_cache(maxsize=1)  # a Python worker keeps what it has learnt from one task to the next
def _counter(pieces: tuple[tuple[str, float], ...]) -> Callable[[pa.Array], list[pa.Array]]:
    counter = PieceCounter(pieces)
    return lambda texts: [pa.array(map(counter.text, texts.to_pylist()), pa.int64())]


def count_tokens(documents: DataFrame, model: str, text: str = "text") -> DataFrame:
    """Add n_tokens, the number of unigram pieces of each whole text; 0 for NULL.

    `model` is the path of a SentencePiece file that the calling process can read; its scores are
    taken as unigram scores.
    """
    pieces = documents.sparkSession.sparkContext.broadcast(tuple(read_pieces(model)))
    return add_text_columns(documents, text, "n_tokens bigint", lambda: _counter(pieces.value))
