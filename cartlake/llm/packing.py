"""Packing documents into fixed-length training sequences.

Documents are tokenized and split only if they exceed the sequence length. The histogram of piece
lengths defines a cutting-stock problem. Each slot in each resulting pattern maps to a range of
ranks among the pieces sorted by length, so a join assigns pieces to sequences.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from tokenizers import Tokenizer

from cartlake.llm.batches import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    apply_text_udf,
)
from cartlake.llm.columns import let
from cartlake.llm.cutting_stock import plan_bins
from cartlake.operators.ranking import with_global_rank
from cartlake.sources.scratch import materialize

SEQUENCE_LENGTH = 4_096
END_ID, PADDING_ID = 2, 0

# Lengths are rounded up to this many steps, which bounds the histogram and the broadcast plan.
LENGTH_STEPS = 512

# A worker clears its cache of encoded words once it reaches either limit.
REMEMBERED_BYTES = 24 << 20
REMEMBERED_CHUNKS = 256

# Words encoded in one call are each followed by this separator, which rarely occurs in real text.
WORDS_PER_CALL = 256
WORD_SEPARATOR = " \a "

# Token ids are stored contiguously in a binary column, using this dtype.
ID_TYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of up to ``sequence_length`` ids.

    Each piece has a ``doc_id``, ``start``, ``length``, the document's ``doc_tokens`` and its ``ids``
    as ``ID_TYPE``. ``by_word`` encodes each distinct word only once, which is much faster and gives
    the same ids provided that the tokenizer drops whitespace.

    A null or empty text yields only the end id, and a long text as many pieces as needed. Every row
    is treated as a document, even if it is a duplicate or has a null id. Other columns are ignored.
    """
    # A worker deserializes a broadcast once, so its tasks share the tokenizer and the word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_file(tokenizer_path), [])
    )

    def encode(texts: pa.Array) -> pa.Array:
        tokenizer, cache = broadcast_state.value
        if by_word:
            return encode_by_word(tokenizer, texts, cache)
        return _encode_to_array(tokenizer, texts.to_pylist())

    def split_into_pieces(token_ids: Column, n_tokens: Column) -> Column:
        def build_piece(start: Column) -> Column:
            length = least(n_tokens - start, lit(sequence_length))
            width = ID_TYPE.itemsize
            return struct(
                start.cast("long").alias("start"),
                length.cast("long").alias("length"),
                n_tokens.cast("long").alias("doc_tokens"),
                substring(token_ids, start * width + 1, length * width).alias("ids"),
            )

        return transform(
            sequence(lit(0), n_tokens - 1, lit(sequence_length)), build_piece
        )

    ids = concat(apply_text_udf(encode, "binary"), lit(_ids_to_bytes([end_id])))
    pieces = let(
        ids,
        lambda x: split_into_pieces(x, (F.length(x) / ID_TYPE.itemsize).cast("int")),
    )
    return docs.select("doc_id", pieces.alias("pieces")).select(
        "doc_id", inline_outer("pieces")
    )


def encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: list[pa.RecordBatch]
) -> pa.Array:
    """Encode each text by concatenating its words' ids, adding newly encoded words to ``cache``.

    The cache starts empty and is only an optimization: its contents never affect the result.
    """
    is_full = sum(chunk.nbytes for chunk in cache) >= REMEMBERED_BYTES
    if is_full or len(cache) >= REMEMBERED_CHUNKS:
        cache.clear()
    words = Words.of(texts.cast(pa.string()))
    lookup = pa.Table.from_batches(cache, _WORD_IDS_SCHEMA)
    lookup = lookup.filter(pc.is_in(lookup["word"], words.distinct))
    new_words = words.distinct.filter(
        pc.invert(pc.is_in(words.distinct, lookup["word"].combine_chunks()))
    )
    new_ids = _encode_words(
        tokenizer, new_words.to_numpy(zero_copy_only=False).tolist()
    )
    new_ids = pa.chunked_array(new_ids, pa.binary()).combine_chunks()
    cache.append(pa.record_batch([new_words, new_ids], schema=_WORD_IDS_SCHEMA))

    lookup = pa.Table.from_batches([*lookup.to_batches(), cache[-1]])
    indices = pc.index_in(words.distinct, lookup["word"].combine_chunks()).to_numpy()[
        words.codes
    ]
    ids, word_offsets = to_byte_buffer(lookup["ids"].combine_chunks().take(indices))
    return to_binary_array(ids, word_offsets[lengths_to_offsets(words.counts)])


def assign_to_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both from 0 without gaps.

    Pieces need a ``doc_id``, a ``start`` and a ``length`` from 1 to the sequence length; any other
    length raises ``ValueError``. Pieces of equal length are ranked by id and start, and duplicate
    rows each get their own position. All other columns are preserved and shuffled once. Empty input
    gives empty output.
    """
    numbered = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), monotonically_increasing_id().alias("number")
    )
    numbered = materialize(numbered, "pieces")
    steps = min(LENGTH_STEPS, sequence_length)
    size = ceil(col("length") * steps / sequence_length)
    sized = numbered.select("number", "piece.doc_id", "piece.start", "piece.length")
    sized = sized.withColumn("size", size)

    demand = np.zeros(steps + 1, np.int64)
    for piece_size, count in (
        sized.groupBy(when(size.between(1, steps), size)).count().collect()
    ):
        if piece_size is None:
            raise ValueError(
                f"{count} pieces are not 1 to {sequence_length} tokens long"
            )
        demand[piece_size] = count
    slots = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist(list(_allocate_slots(demand)), _SLOT_SCHEMA)
    )

    ranked = with_global_rank(sized, ["length", "doc_id", "start", "number"], "rank")
    rank_in_slot = col("rank") - col("first_rank")
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_slot, col("per_sequence")
    )
    longest_first = Window.partitionBy("sequence_id").orderBy(desc("rank"))
    assignments = (
        ranked.join(broadcast(slots), "size")
        .filter((rank_in_slot >= 0) & (rank_in_slot < col("pieces")))
        .withColumn("sequence_id", sequence_id)
        .withColumn("offset", F.sum("length").over(longest_first) - col("length"))
    )
    return numbered.join(assignments, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    assigned_pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    padding_id: int = PADDING_ID,
) -> DataFrame:
    """Return each sequence's ``ids`` and ``n_tokens``, and its pieces' ``doc_ids`` and ``offsets``.

    The ids are padded to the sequence length, unless the token count is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        ids, sequence_length * ID_TYPE.itemsize, lit(_ids_to_bytes([padding_id]))
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        )
    )


_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("size", "first_rank", "pieces", "per_sequence", "first_sequence"), pa.int64()
    )
)


def _allocate_slots(demand: np.ndarray) -> Iterator[dict[str, int]]:
    """Allocate the rank ranges of each piece size to the planned packing patterns."""
    next_rank = 1 + lengths_to_offsets(demand)
    first_sequence = 0
    for pattern, n_sequences in plan_bins(demand):
        for size in np.flatnonzero(pattern):
            n_pieces = pattern[size] * n_sequences
            yield dict(
                zip(
                    _SLOT_SCHEMA.names,
                    (size, next_rank[size], n_pieces, pattern[size], first_sequence),
                )
            )
            next_rank[size] += n_pieces
        first_sequence += n_sequences


def _ids_to_bytes(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def _encode_all(tokenizer: Tokenizer, texts: list[str]) -> Iterator[bytes]:
    # Default to single-threaded tokenization, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for start in range(0, len(texts), 256):
        batch = tokenizer.encode_batch_fast(
            texts[start : start + 256], add_special_tokens=False
        )
        yield from (_ids_to_bytes(encoding.ids) for encoding in batch)


def _encode_to_array(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    return pa.array(_encode_all(tokenizer, texts), pa.binary())


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[pa.Array]:
    """Encode each word, joining many words into one text to amortize the per-text overhead.

    Falls back to encoding words individually if separators cannot be distinguished from word ids.
    """

    def encode_text(text: str) -> np.ndarray:
        return np.frombuffer(next(_encode_all(tokenizer, [text])), ID_TYPE)

    separator_ids = encode_text(WORD_SEPARATOR)
    if len(separator_ids) != 1:
        yield _encode_to_array(tokenizer, words)
        return
    for start in range(0, len(words), WORDS_PER_CALL):
        batch = words[start : start + WORDS_PER_CALL]
        ids = encode_text(WORD_SEPARATOR.join(batch) + WORD_SEPARATOR)
        lengths = np.diff(np.flatnonzero(ids == separator_ids), prepend=-1) - 1
        if len(lengths) == len(batch):
            yield to_binary_array(
                ids[ids != separator_ids],
                lengths_to_offsets(lengths) * ID_TYPE.itemsize,
            )
        else:
            yield _encode_to_array(tokenizer, batch)
