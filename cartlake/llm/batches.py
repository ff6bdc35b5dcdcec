"""Utilities for processing Arrow batches of text in chunks of bounded size."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cartlake.llm.columns import text_or_empty

# A task's arrays use roughly a dozen times as much memory as the chunk being processed.
CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 2_048

# Smaller chunks add little overhead for operations that do not aggregate across texts.
PER_TEXT_THRESHOLD_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def chunks(*columns: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices of about ``chunk_bytes`` each, without splitting any text."""
    sizes = sum(pc.binary_length(texts).to_numpy() for texts in columns)
    weights = np.maximum(sizes, CHUNK_BYTES // CHUNK_ROWS)
    starts = np.flatnonzero(
        np.diff(np.cumsum(weights, dtype=np.int64) // chunk_bytes, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to chunks of the ``text`` column in an Arrow UDF, treating nulls as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in chunks(texts, chunk_bytes=PER_TEXT_THRESHOLD_BYTES):
                yield func(texts[row_slice])
                # Workers are reused across tasks, and Arrow's pool would retain freed memory.
                pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)(text_or_empty())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch. Per-word computations run on ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray  # Index into ``distinct`` of each word, in text order.
    owners: np.ndarray  # Index of the text that each word belongs to.
    counts: np.ndarray  # Word count of each text.

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        parts = cls.listed(pc.ascii_split_whitespace(texts))
        is_word = (pc.binary_length(parts.distinct).to_numpy() > 0)[parts.codes]
        text_indices = parts.owners[is_word]
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(parts.distinct, parts.codes[is_word], text_indices, counts)

    @classmethod
    def listed(cls, word_lists: pa.ListArray) -> "Words":
        """Build from pre-tokenised texts."""
        encoded = word_lists.flatten().dictionary_encode()
        counts = word_lists.value_lengths().to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            parent_indices(counts),
            counts,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks."""
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct word, over the words of each text."""
        sums = np.bincount(self.owners, values[self.codes], len(self.counts))
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from :func:`to_byte_buffer` output without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Zip the named arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map random 64-bit integers to uniform floats in the open interval (0, 1)."""
    return ((bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52
