"""Text scoring with a word-level probabilistic suffix tree trained on a full corpus.

A text is tokenized into ASCII-lowercased words followed by an end token, each identified by its
64-bit hash. In contexts, the end token and each frequent token have their own symbol. All other
tokens map to one rare symbol, whose probability is split among them by count.

The vocabulary and tree levels grow with the corpus, so they remain DataFrames. A text's score is a
sum of weights over its tokens and n-grams. The most frequent weights (the head) are broadcast. The
rest (the tail) are sharded, and each block of texts fetches them with batched lookup requests. The
texts are scored in passes, one subset at a time.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.batches import (
    PER_TEXT_THRESHOLD_BYTES,
    Words,
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    chunks,
    apply_text_udf,
    to_list_array,
    parent_indices,
    to_struct_array,
)
from cartlake.llm.columns import text_or_empty
from cartlake.llm.key_filter import KeyFilter
from cartlake.llm.parcels import pack_by_partition, unpack_payloads
from cartlake.llm.suffix_tree import SuffixTree, context_key, keys_of, walk_levels
from cartlake.operators.copies import union_all
from cartlake.operators.joins import skew_join
from cartlake.sources.scratch import (
    bucketed,
    freeing_shuffles,
    materialize,
    materialized,
)

# Arbitrary values, but they must look like hashes to avoid n-gram key collisions.
END_TOKEN = 0x6A09E667F3BCC908
RARE_SYMBOL = 0x3C6EF372FE94F82B
PSEUDO_COUNT = 0.5

# Maximum number of symbols and weights to broadcast. The rest are joined, with the same result.
HEAD_SYMBOLS = 1_000_000
HEAD_WEIGHTS = 250_000

# Approximate number of weights, and of keys to count or look up, that a task handles at a time.
SHARD_WEIGHTS = 500_000
GROUP_KEYS = 2_000_000

# Each block of texts sends one request per shard. Block size scales with the shard count, up to
# what a task can hold, so that a larger model does not mean more, smaller requests per text.
BLOCK_BYTES_PER_SHARD = 128 << 10
MAX_BLOCK_BYTES = 16 << 20

# A larger model needs more lookups per text, so scoring is split into more passes.
SHARDS_PER_PASS = 5
MAX_PASSES = 8

# Lanes (shard replicas) are hashed into buckets. With spare buckets, a task rarely gets two lanes.
BUCKETS_PER_LANE = 8

_WEIGHT_DTYPES = {
    "n_known": np.int64,
    "refund": np.float64,
    "gain": np.float64,
    "depth": np.int64,
}
_SUMS_SCHEMA = "n_known long, refund double, gain double, depth long"
_SHARD_REQUEST_SCHEMA = "struct<shard: long, keys: binary, owners: binary>"
_PARTIAL_SUMS_SCHEMA = (
    f"n_tokens long, {_SUMS_SCHEMA}, rest array<{_SHARD_REQUEST_SCHEMA}>"
)
_SHARD_RESPONSE_DTYPE = np.dtype(
    [("n_known", "i1"), ("depth", "i2"), ("refund", "f8"), ("gain", "f8")]
)


@dataclass(frozen=True)
class TreeGrowthConfig:
    """Settings that limit the growth of the suffix tree.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
    Rarer n-grams back off to the shorter context. See :meth:`SuffixTree.grown` for
    ``prior_weight`` and ``min_divergence``.
    """

    max_context: int = 3
    min_count: int = 5
    prior_weight: float = 20.0
    min_divergence: float = 2.0


@dataclass(frozen=True)
class Alphabet:
    """A broadcast index of the most frequent symbols (``head``) and the other keys (``tail``)."""

    head: Broadcast
    tail: DataFrame

    def annotated(self, texts: DataFrame) -> DataFrame:
        """Add a ``tail_symbols`` column listing the tail symbols found in each ``text``."""
        if self.tail.isEmpty():
            return texts.withColumn("tail_symbols", array().cast("array<long>"))
        head = self.head

        def find_non_head_tokens(chunk: pa.Array) -> pa.Array:
            tokens, codes, starts = _tokenize(chunk)
            not_in_head = (head.value.get_indexer(tokens) < 0)[codes]
            return to_list_array(
                tokens[codes[not_in_head]],
                np.add.reduceat(not_in_head, starts, dtype=np.int64),
            )

        # Texts with the same digest share a list. Extra symbols from hash collisions are harmless.
        hashed = texts.withColumn("digest", xxhash64("text"))
        keys = array_distinct(apply_text_udf(find_non_head_tokens, "array<long>"))
        lookup_keys = hashed.select("digest", keys.alias("keys"))
        lookup_keys = lookup_keys.select("digest", explode("keys").alias("key"))
        matched = skew_join(lookup_keys, self.tail, ["key"], "inner")
        matched = matched.groupBy("digest").agg(
            collect_set("key").alias("tail_symbols")
        )
        return skew_join(hashed, matched, ["digest"]).drop("digest")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted suffix tree and the score ``weights`` for each token or n-gram ``key``."""

    weights: DataFrame
    train_tokens: int
    distinct_tokens: int
    alphabet: Alphabet
    tree: SuffixTree


def fit_language_model(
    docs: DataFrame, config: TreeGrowthConfig = TreeGrowthConfig()
) -> LanguageModel:
    """Fit a model on the ``text`` column, with one pass per tree level. Duplicate rows all count."""
    with freeing_shuffles(docs.sparkSession):
        return _fit(docs, config)


def _fit(docs: DataFrame, config: TreeGrowthConfig) -> LanguageModel:
    texts = docs.select(text_or_empty().alias("text"))
    key = col("key")
    count = col("count")
    vocabulary = materialize(_count_tokens(texts), "vocabulary")
    n_tokens, vocab_size = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()

    symbol = when((count >= config.min_count) | (key == END_TOKEN), key).otherwise(
        RARE_SYMBOL
    )
    symbols = vocabulary.groupBy(symbol.alias("key")).agg(
        F.sum(count).alias("count"), F.count("*").alias("kinds")
    )
    n_distinct = col("kinds") + (key == RARE_SYMBOL).cast("int")
    probability = (count + PSEUDO_COUNT * n_distinct) / _smoothed_total(
        n_tokens, vocab_size
    )
    tree = SuffixTree.root(symbols.select(key, count, probability.alias("probability")))
    head, tail = (
        df.select(key) for df in _split_head_tail(tree.levels[0], HEAD_SYMBOLS)
    )
    alphabet = Alphabet(
        _broadcast(docs, pd.Index(head.toArrow()["key"].to_numpy())), tail
    )

    with materialized(
        _encode_symbols(alphabet.annotated(texts), alphabet.head), "texts"
    ) as texts:
        for _ in range(config.max_context):
            ngrams = _count_frequent_ngrams(
                texts, alphabet.head, tree, n_tokens, config.min_count
            )
            ngrams = materialize(ngrams, "frequent")
            if ngrams.isEmpty():
                break
            tree = tree.grown(ngrams, config.prior_weight, config.min_divergence)

    # Every token is first scored as unseen; this corrects the score of tokens seen in training.
    correction = log10(1 + count / PSEUDO_COUNT)
    token_weights = vocabulary.withColumns(
        {"n_known": lit(1), "refund": correction, "gain": lit(0.0), "depth": lit(0)}
    )
    # Include the rare symbol even if it has no weight, to keep this hot key out of the join.
    rare_symbol = tree.levels[0].where(key == RARE_SYMBOL).select(key, count)
    terms = union_all([token_weights, rare_symbol, *tree.terms()]).fillna(
        0, list(_WEIGHT_DTYPES)
    )
    sums = [F.sum(name).alias(name) for name in _WEIGHT_DTYPES]
    weights = terms.groupBy(key).agg(F.max(count).alias("count"), *sums)
    return LanguageModel(
        materialize(weights, "weights"), n_tokens, vocab_size, alphabet, tree
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, token counts and likelihood under the model.

    ``n_known`` is how many of the ``n_tokens`` were seen in training. ``score`` is the log10
    probability of the whole text, and ``base_score`` is its unigram equivalent: a token seen c
    times has probability (c + 0.5) / (N + 0.5 * (V + 1)) for N training tokens and vocabulary size
    V. ``perplexity`` is per token, and ``mean_context`` is the mean context length of the states
    used.

    A null or empty text is scored as just the end token. Duplicate rows and null ids are scored
    normally, other columns are ignored, and empty input returns an empty DataFrame. A model
    trained on an empty corpus scores everything 0.
    """
    with freeing_shuffles(docs.sparkSession):
        sums = _sum_weights(docs.select("doc_id", text_or_empty().alias("text")), model)
    unseen_log_p = math.log10(
        PSEUDO_COUNT / _smoothed_total(model.train_tokens, model.distinct_tokens)
    )
    n_tokens = col("n_tokens")
    base_score = unseen_log_p * n_tokens + col("refund")
    score = base_score + col("gain")
    return sums.select(
        "doc_id",
        n_tokens,
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
        (col("depth") / n_tokens).alias("mean_context"),
    )


def _sum_weights(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each text's ``doc_id``, ``n_tokens`` and weight sums. Each pass retains only these."""
    head, tail = _split_head_tail(model.weights, HEAD_WEIGHTS)
    n_shards = 1 + tail.count() // SHARD_WEIGHTS
    n_passes = min(math.ceil(n_shards / SHARDS_PER_PASS), MAX_PASSES)
    tail = tail.select(
        pmod("key", lit(n_shards)).alias("shard"), "key", *_WEIGHT_DTYPES
    )
    head_scores = arrow_udf(
        _make_head_scorer(model, head, n_shards), _PARTIAL_SUMS_SCHEMA
    )("text", "tail_symbols")
    sums, exit_stack = [], ExitStack()

    @cache
    def replicate_tail(n_lanes: int) -> DataFrame:
        first_lane = col("shard") * n_lanes
        replicas = tail.withColumn(
            "lane", explode(sequence(first_lane, first_lane + n_lanes - 1))
        )
        replicas = replicas.drop("shard")
        n_buckets = n_shards * n_lanes * BUCKETS_PER_LANE
        if n_passes == 1:
            return replicas.repartition(n_buckets, "lane")
        return exit_stack.enter_context(bucketed(replicas, "lanes", "lane", n_buckets))

    with exit_stack:
        for pass_id in range(n_passes):
            subset = texts.where(pmod(xxhash64("doc_id"), n_passes) == pass_id)
            subset = model.alphabet.annotated(subset)
            partial_sums = subset.select("doc_id", head_scores.alias("reading")).select(
                "doc_id", "reading.*", monotonically_increasing_id().alias("row")
            )
            with materialized(partial_sums, "readings") as partial_sums:
                sums.append(
                    materialize(_add_tail_weights(partial_sums, replicate_tail), "sums")
                )
    return union_all(sums)


def _add_tail_weights(
    partial_sums: DataFrame, replicate_tail: Callable[[int], DataFrame]
) -> DataFrame:
    """Look up each block's tail weights in the model shards and add them to the partial sums.

    A block is identified by the ``row`` of its first text. When a shard receives many keys,
    requests are salted across several replicas, or lanes. ``replicate_tail`` takes the number of
    lanes per shard and returns the weights for each ``lane``.
    """
    requests = partial_sums.select(col("row").alias("block"), inline("rest"))
    shard_loads = requests.groupBy("shard").agg(
        F.sum(octet_length("keys") / 8).alias("keys")
    )
    n_lanes = 1 + int(shard_loads.agg(F.max("keys")).first()[0] or 0) // GROUP_KEYS
    requests = requests.withColumn(
        "lane", col("shard") * n_lanes + pmod(F.hash("block"), n_lanes)
    )
    cogrouped = requests.groupBy("lane").cogroup(
        replicate_tail(n_lanes).groupBy("lane")
    )
    tail_sums = (
        cogrouped.applyInArrow(
            _look_up_weights, "block long, owners binary, weights binary"
        )
        .groupBy("block")
        .applyInArrow(_sum_by_text, f"row long, {_SUMS_SCHEMA}")
        .withColumnsRenamed({name: f"tail_{name}" for name in _WEIGHT_DTYPES})
    )
    sums = (
        (col(name) + zeroifnull(f"tail_{name}")).alias(name) for name in _WEIGHT_DTYPES
    )
    return partial_sums.join(tail_sums, "row", "left").select(
        "doc_id", "n_tokens", *sums
    )


def _look_up_weights(asked: pa.Table, weights: pa.Table) -> pa.Table:
    """Replace the ``keys`` of each lookup request with the corresponding ``weights``."""
    key_index, weight_values = _build_weight_index(weights)
    indexers = (
        key_index.get_indexer(np.frombuffer(keys.as_py(), np.int64))
        for keys in asked["keys"]
    )
    payloads = [
        pa.array([weight_values.take(indexer).tobytes()]) for indexer in indexers
    ]
    responses = pa.chunked_array(payloads, pa.binary())
    return pa.table(
        {"block": asked["block"], "owners": asked["owners"], "weights": responses}
    )


def _sum_by_text(parcels: pa.Table) -> pa.Table:
    """Sum the ``weights`` in one block's lookup responses per text, keyed by ``row``."""
    text_indices = unpack_payloads(parcels["owners"], np.int32).astype(np.int64)
    weights = unpack_payloads(parcels["weights"], _SHARD_RESPONSE_DTYPE)
    sums = {
        name: np.bincount(text_indices, weights[name]).astype(dtype)
        for name, dtype in _WEIGHT_DTYPES.items()
    }
    return pa.table(
        {"row": parcels["block"][0].as_py() + np.arange(text_indices.max() + 1), **sums}
    )


def _build_weight_index(weights: pa.Table) -> tuple[pd.Index, np.ndarray]:
    """Return a key index and its weights, with a trailing zero row for missing keys (index -1)."""
    weight_values = np.zeros(len(weights) + 1, _SHARD_RESPONSE_DTYPE)
    for name in _WEIGHT_DTYPES:
        weight_values[name][:-1] = weights[name].to_numpy()
    return pd.Index(weights["key"].to_numpy()), weight_values


def _smoothed_total(n_tokens: int, vocab_size: int) -> float:
    return n_tokens + PSEUDO_COUNT * (vocab_size + 1)


def _broadcast(df: DataFrame, value: object) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(value)


def _split_head_tail(df: DataFrame, head_size: int) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into at most ``head_size`` rows with the highest ``count``, and the rest."""
    # Counts that sum to n have fewer than sqrt(2 * n) distinct values, so this is safe to collect.
    histogram = df.groupBy("count").agg(F.count("*").alias("rows")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    exceeds_limit = histogram["rows"].to_numpy().cumsum() > head_size
    in_head = col("count") > int(
        histogram["count"].to_numpy()[exceeds_limit].max(initial=0)
    )
    return df.where(in_head), df.where(~in_head)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct tokens, the concatenated texts as indices into them, and text offsets."""
    words = Words.of(pc.ascii_lower(texts))
    tokens = np.append(words.hashes().view(np.int64), END_TOKEN)
    codes = np.insert(
        words.codes.astype(np.int64), words.counts.cumsum(), len(tokens) - 1
    )
    return tokens, codes, lengths_to_offsets(words.counts + 1)[:-1]


def _tokens_to_symbols(
    head: pd.Index, tail_symbols: pa.Array, tokens: np.ndarray
) -> np.ndarray:
    in_alphabet = head.get_indexer(tokens) >= 0
    in_alphabet[~in_alphabet] = pd.Index(tokens[~in_alphabet]).isin(
        tail_symbols.flatten().to_numpy()
    )
    return np.where(in_alphabet, tokens, RARE_SYMBOL)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], col_name: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunks(batch[col_name]):
            yield batch[rows]


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return the occurrence ``count`` for each token ``key``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, "text"):
            tokens, codes, _ = _tokenize(chunk["text"])
            counts = np.bincount(codes)
            yield pa.record_batch(
                {"key": tokens[counts > 0], "count": counts[counts > 0]}
            )

    partial_counts = texts.mapInArrow(count_partition, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _encode_symbols(texts: DataFrame, alphabet: Broadcast) -> DataFrame:
    """Encode each text as head indices (``places``), with -1 for symbols stored in ``tail``."""

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokens, codes, starts = _tokenize(chunk["text"])
        symbols = _tokens_to_symbols(alphabet.value, chunk["tail_symbols"], tokens)
        indices = alphabet.value.get_indexer(symbols).astype(np.int32)[codes]
        offsets = np.append(starts, len(codes))
        tail_positions = np.flatnonzero(indices < 0)
        tail = symbols[codes[tail_positions]]
        tail_offsets = np.searchsorted(tail_positions, offsets)
        return pa.record_batch(
            {
                "places": to_binary_array(
                    indices.view(np.uint8), offsets * indices.itemsize
                ),
                "tail": to_binary_array(
                    tail.view(np.uint8), tail_offsets * tail.itemsize
                ),
            }
        )

    schema = "places binary, tail binary"
    return texts.mapInArrow(
        lambda batches: map(encode_chunk, _iter_chunks(batches, "text")), schema
    )


def _decode_symbols(
    head: pd.Index, indices: np.ndarray, tail: np.ndarray
) -> np.ndarray:
    """Decode head ``indices`` into symbols, taking the next value from ``tail`` for each -1."""
    symbols = np.append(head.values, 0).take(indices)
    symbols[indices < 0] = tail
    return symbols


def _count_frequent_ngrams(
    texts: DataFrame,
    alphabet: Broadcast,
    tree: SuffixTree,
    n_tokens: int,
    min_count: int,
) -> DataFrame:
    """Return the ``context``, last ``symbol`` and ``count`` of the next level's frequent n-grams.

    ``texts`` is the output of :func:`_encode_symbols`. Each chunk's partial counts are partitioned
    by key into buckets, whose number scales with the corpus. N-grams are shuffled in the same
    encoding as the texts, since indices are narrow and compress well. Their keys are wide and
    incompressible, so they are recomputed in the final aggregation.
    """
    depth = len(tree.levels)
    key_filter = _broadcast(texts, KeyFilter.of(tree.levels[-1]))
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, 2 * n_tokens // GROUP_KEYS)

    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        indices, offsets = to_byte_buffer(chunk["places"])
        indices = indices.view(np.int32)
        symbols = _decode_symbols(
            alphabet.value, indices, to_byte_buffer(chunk["tail"])[0].view(np.int64)
        )
        starts = offsets[:-1] // indices.itemsize
        *lower_levels, (_, ngrams, is_candidate) = walk_levels(
            symbols, starts, END_TOKEN, depth
        )
        if lower_levels:
            # An n-gram can only be frequent if both its prefix and its suffix are.
            _, suffixes, _ = lower_levels[-1]
            may_be_frequent = key_filter.value.passes(suffixes)
            is_candidate = is_candidate & may_be_frequent & np.roll(may_be_frequent, 1)
        codes, keys = pd.factorize(ngrams[is_candidate])
        end_positions = np.empty(len(keys), np.int64)
        end_positions[codes] = np.flatnonzero(is_candidate)
        bucket_ids = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
        order, (buckets, sizes) = bucket_ids.argsort(kind="stable"), np.unique(
            bucket_ids, return_counts=True
        )
        # The preceding end token is a text's start marker. For the first text it is at position -1.
        positions = np.column_stack(
            [end_positions[order] - lag for lag in range(depth, -1, -1)]
        ).ravel()
        indices = indices[positions]
        lengths = sizes * (depth + 1)
        tail_positions = np.flatnonzero(indices < 0)
        tail_lengths = np.diff(
            np.searchsorted(tail_positions, lengths_to_offsets(lengths))
        )
        return pa.record_batch(
            {
                "bucket": buckets.astype(np.int64),
                "counts": to_list_array(
                    np.bincount(codes).astype(np.int32)[order], sizes
                ),
                "places": to_list_array(indices, lengths),
                "tail": to_list_array(symbols[positions[tail_positions]], tail_lengths),
            }
        )

    def merge_counts(parcels: pa.Table) -> pa.Table:
        def flatten(col_name: str) -> np.ndarray:
            return pc.list_flatten(parcels[col_name]).to_numpy()

        symbols = (
            _decode_symbols(alphabet.value, flatten("places"), flatten("tail"))
            .reshape(-1, depth + 1)
            .T
        )
        codes, keys = pd.factorize(reduce(keys_of, symbols))
        counts = np.bincount(codes, flatten("counts")).astype(np.int64)
        last_symbols = np.empty(len(keys), np.int64)
        last_symbols[codes] = symbols[-1]
        return pa.table({"key": keys, "symbol": last_symbols, "count": counts}).filter(
            counts >= min_count
        )

    schema = "bucket long, counts array<int>, places array<int>, tail array<long>"
    return (
        texts.mapInArrow(
            lambda batches: map(count_chunk, _iter_chunks(batches, "places")), schema
        )
        .groupBy("bucket")
        .applyInArrow(merge_counts, "key long, symbol long, count long")
        .select(
            context_key(col("key"), col("symbol")).alias("context"), "symbol", "count"
        )
    )


def _make_head_scorer(model: LanguageModel, head: DataFrame, n_shards: int) -> Callable:
    """Build a function that sums ``head`` weights per text and packs the other keys by shard.

    A block's lookup requests are stored in the ``rest`` field of its first text, and their
    ``owners`` are row offsets from that text.
    """
    alphabet = model.alphabet.head
    max_context = len(model.tree.states)
    head_weights = _broadcast(
        head, _build_weight_index(head.select("key", *_WEIGHT_DTYPES).toArrow())
    )
    key_filter = _broadcast(
        head, KeyFilter.of(model.weights.where(col("n_known") == 0))
    )
    block_bytes = min(n_shards * BLOCK_BYTES_PER_SHARD, MAX_BLOCK_BYTES)

    def score_chunk(texts: pa.Array, tail_symbols: pa.Array) -> dict[str, np.ndarray]:
        tokens, codes, starts = _tokenize(texts)
        tokens, symbols = (
            tokens[codes],
            _tokens_to_symbols(alphabet.value, tail_symbols, tokens)[codes],
        )
        # A text's end token also accounts for its start-of-text context.
        keys = [tokens, symbols]
        masks = [np.ones(len(tokens), bool), symbols != tokens]
        for _, ngrams, exists in walk_levels(symbols, starts, END_TOKEN, max_context):
            keys.append(ngrams)
            masks.append(exists & key_filter.value.passes(ngrams))
        key_offsets = lengths_to_offsets(
            np.add.reduceat(np.sum(masks, axis=0), starts)
        )[:-1]
        keys = np.column_stack(keys).compress(np.column_stack(masks).ravel())
        key_index, weight_values = head_weights.value
        indices = key_index.get_indexer(keys)
        weights = weight_values.take(indices)
        not_in_head = indices < 0
        sums = {
            name: np.add.reduceat(weights[name], key_offsets, dtype=dtype)
            for name, dtype in _WEIGHT_DTYPES.items()
        }
        unmatched = {
            "keys": keys.compress(not_in_head),
            "n_keys": np.add.reduceat(not_in_head, key_offsets),
        }
        return {"n_tokens": np.diff(starts, append=len(tokens)), **sums, **unmatched}

    def score_block(texts: pa.Array, tail_symbols: pa.Array) -> pa.Array:
        slices = chunks(texts, chunk_bytes=PER_TEXT_THRESHOLD_BYTES)
        results = [score_chunk(texts[rows], tail_symbols[rows]) for rows in slices]
        columns = {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
        keys = columns.pop("keys")
        text_indices = parent_indices(columns.pop("n_keys")).astype(np.int32)
        shard_ids, payloads = pack_by_partition(
            keys % n_shards, keys=keys, owners=text_indices
        )
        request_counts = np.where(np.arange(len(texts)) == 0, len(shard_ids), 0)
        return to_struct_array(
            **columns,
            rest=to_list_array(
                to_struct_array(shard=shard_ids, **payloads), request_counts
            ),
        )

    def score_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, tail_symbols in batches:
            for rows in chunks(texts, chunk_bytes=block_bytes):
                yield score_block(texts[rows], tail_symbols[rows])
                pa.default_memory_pool().release_unused()

    return score_batches
