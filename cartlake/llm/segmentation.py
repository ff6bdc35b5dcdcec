"""SentencePiece encoding and decoding, with sampled segmentations for subword regularisation.

Text is not normalised and out-of-vocabulary characters use byte fallback, so every sample decodes
to exactly the original text. Neither encoding nor decoding requires a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from cartlake.llm.batches import (
    GOLDEN_GAMMA,
    Words,
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    chunks,
    to_list_array,
    mix64,
    parent_indices,
    local_indices,
)
from cartlake.llm.columns import text_or_empty
from cartlake.llm.gumbel_search import Rollout, sample_paths
from cartlake.llm.lattice import SPACE, Lattice, Vocabulary

NUM_SAMPLES = 2
ALPHA = 0.2

_SAMPLE_SCHEMA = """
    sample long, ids array<int>, log_probability double, log_inclusion double, decodes boolean
"""


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = NUM_SAMPLES,
    alpha: float = ALPHA,
    seed: int = 0,
) -> DataFrame:
    """Sample distinct segmentations of each full text, without replacement.

    Returns one row per sample with ``doc_id``, ``sample`` (zero-based index), ``ids``,
    ``log_probability`` (natural log), ``log_inclusion`` (log inclusion probability) and ``decodes``
    (whether it round-trips to the text). A lower ``alpha`` makes the distribution more uniform.

    Sampling depends only on ``seed``, id and text, so task retries and duplicate rows produce the
    same samples. A null id is treated like any other key. A text with too few segmentations returns
    all of them, and null or empty text returns one sample with no ids. Text length is unlimited.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunks(batch["text"]):
                yield _sample_batch(batch[row_slice], vocabulary, samples, alpha)

    seeded_docs = docs.select(
        "doc_id",
        text_or_empty().cast("binary").alias("text"),
        xxhash64(lit(seed).cast("long"), "doc_id").alias("seed"),
    )
    return seeded_docs.mapInArrow(
        encode, f"doc_id {dict(seeded_docs.dtypes)['doc_id']}, {_SAMPLE_SCHEMA}"
    )


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control ids produce no output. Null or out-of-vocabulary ids decode to the unknown token, and
    invalid UTF-8 bytes to the replacement character.
    """

    def decode(id_arrays: pa.Array) -> pa.Array:
        flat_ids = id_arrays.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(vocabulary.spellings))
        lengths = id_arrays.value_lengths().fill_null(0).to_numpy()
        return vocabulary.decode(
            np.where(is_known, flat_ids, vocabulary.unknown_id), lengths
        )

    text = make_valid_utf8(arrow_udf(decode, "binary")(ids).cast("string"))
    return when(isnotnull(ids), text)


def _pretokenize(texts: pa.Array) -> Words:
    """Prepend a space to each non-empty text and split it into words, keeping leading spaces."""
    data, offsets = to_byte_buffer(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
    offsets = offsets + lengths_to_offsets(is_nonempty)
    is_start = np.append(
        np.diff((data == SPACE).view(np.int8), prepend=np.int8(0)) > 0, True
    )
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return Words.listed(
        to_list_array(
            to_binary_array(data, starts), np.diff(np.searchsorted(starts, offsets))
        )
    )


def _sample_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, num_samples: int, alpha: float
):
    words = _pretokenize(batch["text"])
    seeds = batch["seed"].to_numpy().view(np.uint64)
    lattice = Lattice.of(words.distinct, vocabulary, alpha)
    word_seeds = seeds[words.owners] + GOLDEN_GAMMA * local_indices(words.counts).view(
        np.uint64
    )
    rollouts = [
        lattice.sample(words.codes, mix64(word_seeds + np.uint64(n)))
        for n in range(num_samples)
    ]

    word_offsets = lengths_to_offsets(words.counts).tolist()
    samples_by_text = [
        sample_paths(
            lattice,
            [Rollout(edges, offsets[start : end + 1]) for edges, offsets in rollouts],
            seed,
        )
        for start, end, seed in zip(word_offsets, word_offsets[1:], seeds.tolist())
    ]
    paths, log_probabilities, log_inclusions = zip(
        *(sample for samples in samples_by_text for sample in samples)
    )
    sample_counts, lengths = (
        np.array([len(x) for x in group]) for group in (samples_by_text, paths)
    )
    ids = lattice.pieces[np.concatenate(paths)]
    source_rows = batch.take(parent_indices(sample_counts))
    return pa.record_batch(
        {
            "doc_id": source_rows["doc_id"],
            "sample": local_indices(sample_counts),
            "ids": to_list_array(ids, lengths),
            "log_probability": np.array(log_probabilities),
            "log_inclusion": np.array(log_inclusions),
            "decodes": pc.equal(vocabulary.decode(ids, lengths), source_rows["text"]),
        }
    )
