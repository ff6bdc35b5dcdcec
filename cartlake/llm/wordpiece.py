"""Count greedy WordPiece tokens in linear time without materializing them.

The vocabulary is compiled to a trie with failure links, as in LinMaxMatch (Song et al., "Fast
WordPiece Tokenization", 2021). When a character has no transition, the failure link leads to the
state reached after popping the longest matching prefix tokens, whose count is precomputed. No
character is read twice.
"""

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cartlake.llm.batches import Words, apply_text_udf, to_struct_array

CONTINUATION_PREFIX = "##"

_WORD_START, _WORD_INSIDE, _DEAD_END = 0, 1, -1
_COUNT_COLUMNS = ("n_words", "n_unknown", "n_tokens")


@dataclass(frozen=True)
class Automaton:
    """A trie storing each state's transitions, failure link and token count popped on failure."""

    moves: list[dict[str, int]]
    failure: list[int]
    popped: list[int]

    @classmethod
    def of(cls, vocabulary: Iterable[str]) -> "Automaton":
        """Build the automaton from a vocabulary whose continuation pieces start with ``##``."""
        transitions: list[dict[str, int]] = [{}, {}]
        terminal_states = set()
        for piece in vocabulary:
            stripped = piece.removeprefix(CONTINUATION_PREFIX) or piece
            state = _WORD_START if stripped == piece else _WORD_INSIDE
            for character in stripped:
                if character not in transitions[state]:
                    transitions[state][character] = len(transitions)
                    transitions.append({})
                state = transitions[state][character]
            terminal_states.add(state)

        failure = [_DEAD_END] * len(transitions)
        pop_counts = [0] * len(transitions)
        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            for character, state in transitions[parent].items():
                queue.append(state)
                if state in terminal_states:
                    failure[state], pop_counts[state] = _WORD_INSIDE, 1
                    continue
                fallback = failure[parent]
                num_tokens = pop_counts[parent]
                while fallback != _DEAD_END and character not in transitions[fallback]:
                    fallback, num_tokens = (
                        failure[fallback],
                        num_tokens + pop_counts[fallback],
                    )
                if fallback != _DEAD_END:
                    failure[state], pop_counts[state] = (
                        transitions[fallback][character],
                        num_tokens,
                    )
        return cls(transitions, failure, pop_counts)

    def count(self, word: str) -> int:
        """Return a word's longest-match-first token count, or 0 if it cannot be tokenized."""
        transitions = self.moves
        failure = self.failure
        pop_counts = self.popped
        state, num_tokens = _WORD_START, 0
        for character in word:
            while (next_state := transitions[state].get(character)) is None:
                num_tokens += pop_counts[state]
                if (state := failure[state]) == _DEAD_END:
                    return 0
            state = next_state
        while state > _WORD_INSIDE:
            state, num_tokens = failure[state], num_tokens + pop_counts[state]
        return 0 if state == _DEAD_END else num_tokens


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file (one per line) or a SentencePiece ``.model`` file.

    For SentencePiece models, pieces with the whitespace marker start a word and the rest are
    continuation pieces. Single-character pieces can be both.
    """
    if not path.endswith(".model"):
        with open(path, encoding="utf-8") as lines:
            return [line.rstrip("\n") for line in lines]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i)
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    initial_pieces = [
        p.removeprefix("▁") for p in pieces if p.startswith("▁") or len(p) == 1
    ]
    continuation_pieces = [CONTINUATION_PREFIX + piece for piece in pieces]
    return [
        piece
        for piece in dict.fromkeys(initial_pieces + continuation_pieces)
        if piece and "▁" not in piece
    ]


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add or replace the ``n_words``, ``n_unknown`` and ``n_tokens`` columns for each text.

    A word that cannot be tokenized is unknown and counts as one token. Words and texts are never
    truncated, and null or empty text has zero counts. All rows, including duplicates, and all other
    columns are preserved. Empty input returns an empty DataFrame. No shuffle is required.
    """
    automaton = Automaton.of(vocabulary)

    def count(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False)
        token_counts = np.fromiter(
            map(automaton.count, distinct_words), np.int64, len(distinct_words)
        )
        return to_struct_array(
            n_words=words.counts,
            n_unknown=words.sum_by_text(token_counts == 0),
            n_tokens=words.sum_by_text(np.maximum(token_counts, 1)),
        )

    counts = apply_text_udf(count, ", ".join(f"{name} long" for name in _COUNT_COLUMNS))
    return docs.withColumns({name: counts[name] for name in _COUNT_COLUMNS})
