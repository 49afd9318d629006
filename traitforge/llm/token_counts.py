"""Count tokens under a unigram model using Viterbi dynamic programming over a trie.

The best segmentation of a prefix does not depend on what follows it. The corpus's distinct
pre-tokens are therefore shuffled to co-locate common prefixes, then inserted into a trie whose
nodes store the forward score and token count of their prefix. Shared prefixes are scored once, a
pre-token's count is read from its last node, and token ids are never generated. Unshared suffixes
are not stored in the trie; they are scored in a sliding window the size of the longest piece.
"""

import math
import re
from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from traitforge.llm.batches import lengths_to_offsets
from traitforge.llm.word_shuffle import map_words

# SentencePiece's whitespace marker and its penalty for out-of-vocabulary characters.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
# Longer prefixes are rescored for each pre-token to keep memory usage bounded.
MAX_TRIE_DEPTH = 256

_PRE_TOKEN = re.compile(r" *+[^ \n]+| +|\n")


class UnigramModel:
    """A vocabulary of pieces with log-probabilities.

    An unknown character counts as one token, or one per UTF-8 byte with ``byte_fallback``.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool = True):
        self.scores = dict(scores)
        self.byte_fallback = byte_fallback
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        # Index every suffix of each piece so that the backward search can stop early.
        suffixes = {
            piece[start:]: -math.inf for piece in scores for start in range(len(piece))
        }
        self.endings = suffixes | self.scores
        self.longest_piece = max(map(len, scores))

    @classmethod
    def read(cls, path: str | Path) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file, ignoring its text normalisation.

        BPE models store integer merge ranks instead of log-probabilities. Their pieces are assigned
        probabilities from Zipf's law, so the resulting token counts only approximate BPE counts.
        """
        model = SentencePieceProcessor(model_file=str(path))
        ids = range(len(model))
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): model.get_score(i)
            for i in ids
            if not any(is_special(i) for is_special in special_token_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = list(enumerate(sorted(scores, key=scores.get, reverse=True), 1))
            total = sum(1 / rank for rank, _ in ranked)
            scores = {piece: -math.log(rank * total) for rank, piece in ranked}
        return cls(scores, any(map(model.is_byte, ids)))


@dataclass(slots=True)
class _Prefix:
    score: float
    n_tokens: int
    longer: dict[str, "_Prefix"] = field(default_factory=dict)


class PrefixTrie:
    """Trie caching each prefix's best segmentation score and token count. Fewer tokens win ties."""

    def __init__(self, model: UnigramModel):
        self._model, self._root = model, _Prefix(0.0, 0)
        self.n_nodes = 0

    def insert(self, word: str, max_depth: int = MAX_TRIE_DEPTH) -> int:
        """Insert a pre-token and return its token count.

        Only new prefixes are scored, and they are cached up to ``max_depth``.
        """
        node = self._root
        path = deque([node], maxlen=self._model.longest_piece)
        for end, character in enumerate(word, start=1):
            child = node.longer.get(character)
            if child is None:
                child = self._extend(path, word, end)
                if end <= max_depth:
                    node.longer[character] = child
                    self.n_nodes += 1
            path.append(node := child)
        return node.n_tokens

    def insert_sorted(self, words: Sequence[str]) -> list[int]:
        """Insert pre-tokens sorted in ascending order and return their token counts.

        Only the prefix shared with the next pre-token is cached, since no later one shares more.
        """
        return [
            self.insert(word, len(commonprefix([word[:MAX_TRIE_DEPTH], next_word])))
            for word, next_word in zip(words, [*words[1:], ""])
        ]

    def _extend(self, path: deque[_Prefix], word: str, end: int) -> _Prefix:
        """Build the node after ``path`` by choosing the best segmentation ending at ``end``."""
        model = self._model
        best_score = -math.inf
        n_tokens = 0
        last_char = word[end - 1]
        if last_char not in model.scores:
            best_score = path[-1].score + model.unknown_score
            n_tokens = path[-1].n_tokens + (
                len(last_char.encode()) if model.byte_fallback else 1
            )
        for start, ancestor in zip(range(end - 1, -1, -1), reversed(path)):
            score = model.endings.get(word[start:end])
            if score is None:
                break
            score += ancestor.score
            if (
                score > best_score
                or score == best_score
                and ancestor.n_tokens < n_tokens
            ):
                best_score = score
                n_tokens = ancestor.n_tokens + 1
        return _Prefix(best_score, n_tokens)


def pre_tokens(text: str) -> list[str]:
    """Prepend a space, then split the text into words (with their leading spaces) and newlines."""
    return _PRE_TOKEN.findall(" " + text.replace(SPACE_MARK, " ")) if text else []


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, the length of its text's best segmentation.

    Null and empty texts have zero tokens. Duplicate rows and rows with a null id are each counted.
    There is no limit on text or word length. Other columns are dropped regardless of their names,
    and empty input produces no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_word_tokens(words: list[str]) -> list[list[int]]:
        return [
            [count] for count in PrefixTrie(broadcast_model.value).insert_sorted(words)
        ]

    return map_words(
        docs, pre_tokens, count_word_tokens, _sum_token_counts, "n_tokens bigint"
    )


def _sum_token_counts(counts: pa.ListArray) -> dict[str, pa.Array]:
    cumulative_counts = lengths_to_offsets(counts.values.to_numpy())[
        counts.offsets.to_numpy()
    ]
    return {"n_tokens": pa.array(np.diff(cumulative_counts))}
