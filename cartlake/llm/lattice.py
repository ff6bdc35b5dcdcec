"""A SentencePiece vocabulary and the lattice of all possible segmentations of a set of words."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from cartlake.llm.batches import to_binary_array, lengths_to_offsets, to_byte_buffer

SPACE = ord(" ")
WORD_END = 0

# The multiplier and increment of Knuth's 64-bit linear congruential generator.
_MULTIPLIER = np.uint64(6364136223846793005)
_INCREMENT = np.uint64(1442695040888963407)
_DRAW_BITS = 32


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id, plus a byte trie in which transition n leads to state n + 1."""

    spellings: pa.Array
    log_probabilities: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    moves: pd.Index  # Trie transitions, keyed by state * 256 + byte.
    piece_at: np.ndarray  # The id of the piece that ends at each state, or -1.

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a model, which must have byte fallback and no pieces that span multiple words.

        A unigram model's scores are log-probabilities. A BPE model only ranks its pieces, so
        their frequencies are assumed to follow Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if model.unk_id() in byte_ids:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        ids = list(range(len(model)))
        special = {i: model.decode([i]).encode() for i in ids if model.is_control(i)}
        special[model.unk_id()] = model.decode([model.unk_id()]).encode()
        special |= {i: bytes([byte]) for byte, i in enumerate(byte_ids.tolist())}
        piece_bytes = [
            special.get(i, model.id_to_piece(i).replace("▁", " ").encode()) for i in ids
        ]

        transitions: dict[int, int] = {}
        piece_by_state = {}
        for piece_id in (i for i in ids if i not in special):
            if b" " in piece_bytes[piece_id].lstrip(b" "):
                raise ValueError(f"{path} has pieces that span several words")
            state = 0
            for byte in piece_bytes[piece_id]:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            piece_by_state[state] = piece_id
        piece_at = np.array(
            [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )

        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(
                frequencies / frequencies[list(piece_by_state.values())].sum()
            )
        piece_array = pa.array(piece_bytes, pa.large_binary())
        return cls(
            piece_array,
            scores,
            byte_ids,
            model.unk_id(),
            pd.Index(list(transitions)),
            piece_at,
        )

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Decode concatenated ids to bytes per text, stripping the space that encoding prepends."""
        data, piece_offsets = to_byte_buffer(self.spellings.take(ids))
        offsets = piece_offsets[lengths_to_offsets(counts)]
        has_space = (np.diff(offsets) > 0) & (
            np.append(data, np.uint8(0))[offsets[:-1]] == SPACE
        )
        return to_binary_array(
            np.delete(data, offsets[:-1][has_space]),
            offsets - lengths_to_offsets(has_space),
        )


@dataclass(frozen=True)
class Lattice:
    """A segmentation lattice with a node per byte of each word and an edge per piece starting there.

    A segmentation's probability is proportional to the product of its pieces' probabilities raised
    to ``alpha``. Each edge stores its log-probability conditional on its source node, so summing
    along a path gives the path's log-probability.
    """

    entries: np.ndarray  # Each word's first node.
    first_edge: (
        np.ndarray
    )  # Node n has the edges in [first_edge[n], first_edge[n + 1]).
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    log_probabilities: np.ndarray
    cutoffs: (
        np.ndarray
    )  # Sampling picks a node's first edge whose cutoff exceeds the random draw.

    @classmethod
    def of(cls, words: pa.Array, vocabulary: Vocabulary, alpha: float) -> "Lattice":
        """Build the lattices of all words at once, numbering nodes by distance from the word's end."""
        data, offsets = to_byte_buffer(words)
        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
        positions = np.argsort(
            bytes_left.astype(np.min_scalar_type(bytes_left.max(initial=0))),
            kind="stable",
        )
        node_at = np.zeros(len(data) + 1, np.int32)
        node_at[positions] = np.arange(1, len(data) + 1)

        starts, lengths, pieces = _match_pieces(data, bytes_left, positions, vocabulary)
        targets = np.where(
            lengths == bytes_left[starts], WORD_END, node_at[starts + lengths]
        )
        order = np.argsort(node_at[starts], kind="stable")
        sources = node_at[starts[order]]
        targets = targets[order]
        pieces = pieces[order]
        first_edge = lengths_to_offsets(np.bincount(sources, minlength=len(node_at)))

        # Backward pass: sum the weights of all paths from each node to the word's end, in log space.
        log_weights = alpha * vocabulary.log_probabilities[pieces]
        backward = np.zeros(len(node_at))
        for low, high in pairwise((1 + np.bincount(bytes_left).cumsum()).tolist()):
            edges = slice(first_edge[low], first_edge[high])
            log_weights[edges] += backward[targets[edges]]
            group_starts = first_edge[low:high] - edges.start
            backward[low:high] = np.logaddexp.reduceat(log_weights[edges], group_starts)
        log_weights -= backward[sources]

        cumulative = lengths_to_offsets(
            (np.exp(log_weights) * 2.0**_DRAW_BITS).astype(np.int64)
        )
        cutoffs = cumulative[1:] - cumulative[first_edge[sources]]
        cutoffs[first_edge[2:] - 1] = 1 << _DRAW_BITS
        return cls(
            node_at[offsets[:-1]],
            first_edge,
            sources,
            targets,
            pieces,
            log_weights,
            cutoffs,
        )

    def edges_from(self, node: int) -> range:
        """Return the indices of a node's outgoing edges."""
        return range(self.first_edge[node], self.first_edge[node + 1])

    def sample(
        self, words: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per given word and return the concatenated paths and their offsets."""
        active = np.arange(len(words))
        nodes = self.entries[words]
        steps = []
        lengths = np.zeros(len(words), np.int64)
        while len(active):
            seeds = seeds * _MULTIPLIER + _INCREMENT
            draws = (seeds >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(draws >= self.cutoffs[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self.cutoffs[edges[pending]]]
            steps.append((active, edges))
            lengths[active] = len(steps)
            nodes = self.targets[edges]
            unfinished = np.flatnonzero(nodes != WORD_END)
            active = active[unfinished]
            nodes = nodes[unfinished]
            seeds = seeds[unfinished]
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int64)
        for step, (active, edges) in enumerate(steps):
            paths[offsets[active] + step] = edges
        return paths, offsets


def _match_pieces(
    data: np.ndarray,
    bytes_left: np.ndarray,
    positions: np.ndarray,
    vocabulary: Vocabulary,
) -> list[np.ndarray]:
    """Return the start, length and id of every piece found in the words, longest first.

    Positions where no piece starts use byte fallback.
    """
    matches = []
    is_unmatched = np.ones(len(data), bool)
    starts = positions
    states = np.zeros(len(data), np.int64)
    length = 0
    while len(starts):
        states = vocabulary.moves.get_indexer(states * 256 + data[starts + length]) + 1
        length += 1
        pieces = vocabulary.piece_at[states]
        matched = np.flatnonzero(pieces >= 0)
        matches.append(
            (starts[matched], np.full(len(matched), length, np.int32), pieces[matched])
        )
        is_unmatched[starts[matched]] = False
        active = np.flatnonzero((states > 0) & (bytes_left[starts] > length))
        starts, states = starts[active], states[active]
    unmatched = np.flatnonzero(is_unmatched)
    matches.append(
        (
            unmatched,
            np.ones(len(unmatched), np.int32),
            vocabulary.byte_ids[data[unmatched]],
        )
    )
    return [
        np.concatenate(column, dtype=np.int32) for column in zip(*reversed(matches))
    ]
