"""Token counting for a unigram vocabulary, using a Viterbi search that does not materialize the tokens.

An Aho-Corasick automaton finds every piece that occurs in a word. For each position, the search stores only the
best path's score and token count. It follows the ``tokenizers`` library's Unigram model: scores are summed in
double precision, ties prefer the longer final piece, and out-of-vocabulary characters score ten below the lowest
piece score. Consecutive unknown characters count as one token or, with byte fallback, one token per byte.
"""

import heapq
import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from loadlens.llm.corpus import BoundedCache, map_values, text_or_empty

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores, with spaces encoded as ``SPACE_MARK``.

    ``normalizer`` is a serialized SentencePiece model used to normalise text. Without one, only a leading space
    is added.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load a SentencePiece model's normal pieces, excluding control, unknown, unused and byte pieces."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(scores, any(map(model.is_byte, ids)), model.serialized_model_proto())


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return each row's ``doc_id``, text size ``n_bytes`` and best segmentation length ``n_tokens``.

    Null and empty texts have zero tokens, and long texts are never truncated. Rows are processed independently
    without a shuffle, so null and duplicate ids pass through and an empty corpus returns no rows.
    """
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    text = text_or_empty()
    texts_df = docs.select(
        "doc_id", octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    return map_values(
        texts_df,
        "text",
        lambda: _build_token_counter(**broadcast_vocabulary.value),
        "n_tokens long",
    )


def _build_token_counter(
    scores: Mapping[str, float], byte_fallback: bool, normalizer: bytes | None
) -> Callable[[str], tuple]:
    normalize = (
        SentencePieceProcessor(model_proto=normalizer).normalize
        if normalizer
        else _mark_spaces
    )
    count_cache = BoundedCache(PieceCounter(scores, byte_fallback).count)
    # Splitting before each run of spaces is safe unless a piece or a run of unknown characters can span that boundary.
    can_split_words = SPACE_MARK in scores and not any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores
    )
    split = re.compile(
        f"{SPACE_MARK}*+[^{SPACE_MARK}]*+" if can_split_words else ".+", re.DOTALL
    ).findall
    return lambda text: (sum(map(count_cache.__getitem__, split(normalize(text)))),)


def _mark_spaces(text: str) -> str:
    return text and f" {text}".replace(" ", SPACE_MARK)


class PieceCounter:
    """Counts the tokens in a string's best segmentation, using memory bounded by the longest piece's length."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1, False))
        self._automaton.make_automaton()
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._ring = max(map(len, scores)) + 1

    def count(self, text: str) -> int:
        """Return the number of tokens in the best segmentation of the normalised ``text``."""
        # Matches are ordered by end position, then longest first, so ties must keep the first match.
        matches = self._automaton.iter(text)
        if not self._alphabet.issuperset(text):
            matches = heapq.merge(
                matches, self._unknown_characters(text), key=itemgetter(0)
            )

        buffer_size = self._ring
        paths = [(0.0, 0, False)] * buffer_size
        position, best_score = -1, -math.inf
        for end, (length, score, n_tokens, mergeable) in matches:
            path_score, count, prev_mergeable = paths[(end - length) % buffer_size]
            path_score += score
            if end != position or path_score > best_score:
                position, best_score = end, path_score
                paths[end % buffer_size] = (
                    path_score,
                    count if mergeable and prev_mergeable else count + n_tokens,
                    mergeable,
                )
        return paths[position % buffer_size][1]

    def _unknown_characters(
        self, text: str
    ) -> Iterator[tuple[int, tuple[int, float, int, bool]]]:
        """Yield ``(position, (length, score, n_tokens, mergeable))`` for each out-of-vocabulary character.

        Adjacent mergeable matches count as a single token.
        """
        for position, character in enumerate(text):
            if character not in self._alphabet:
                n_tokens = len(character.encode()) if self._byte_fallback else 1
                yield position, (
                    1,
                    self._unknown_score,
                    n_tokens,
                    not self._byte_fallback,
                )
