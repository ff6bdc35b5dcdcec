"""A probabilistic suffix tree over hashed symbols (Ron, Singer and Tishby, 1996), in DataFrames.

Level d stores the frequent n-grams of d + 1 symbols: a context and its next symbol. A context is
retained as a state if its next-symbol distribution diverges enough from that of its suffix. A state
has smoothed estimates for its frequent successors and distributes the remaining probability mass
in proportion to its suffix's distribution. All other contexts back off entirely to their suffix.

An n-gram's 64-bit key is its context's key rotated left by one bit, XORed with its last symbol. The
empty n-gram has key 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    log,
    shiftleft,
    shiftrightunsigned,
    when,
)

from cartlake.operators.joins import skew_join
from cartlake.sources.scratch import materialize


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree stored as ``levels``, root first, and the ``states`` of each non-root level.

    A level stores each n-gram's ``key`` and ``count``, the key of its ``suffix``, the
    ``probability`` of its last symbol, and the ``depth`` of the state that predicts it. A state
    stores its ``context``, ``count``, ``backoff`` (the weight on its suffix's probability for an
    unlisted symbol) and ``deeper`` (its depth minus that of the longest state among its suffixes).
    """

    levels: tuple[DataFrame, ...]
    states: tuple[DataFrame, ...] = ()

    @classmethod
    def root(cls, symbols: DataFrame) -> "SuffixTree":
        """Build a root-only tree from each symbol's ``key``, ``count`` and ``probability``."""
        level = symbols.withColumns({"suffix": lit(0).cast("long"), "depth": lit(0)})
        return cls((materialize(level, "symbols"),))

    def grown(
        self, ngram_counts: DataFrame, prior_weight: float, min_divergence: float
    ) -> "SuffixTree":
        """Return the tree extended by one level from rows of ``context``, ``symbol`` and ``count``.

        Each context's estimates are smoothed with ``prior_weight`` pseudo-counts from its suffix's
        distribution. The context is retained if its KL divergence from that distribution, summed
        over its occurrences, is at least ``min_divergence`` nats per listed successor.
        """
        parent_level = self.levels[-1]
        depth = len(self.levels)
        count, context_count, prob, suffix_prob = map(
            col, ("count", "seen", "own", "inherited")
        )
        contexts = parent_level.selectExpr(
            "key AS context", "count AS seen", "suffix AS shorter"
        )
        suffixes = parent_level.selectExpr(
            "key AS suffix", "probability AS inherited", "depth"
        )
        ngrams = skew_join(ngram_counts, contexts, ["context"]).withColumn(
            "suffix", _extend_key("shorter")
        )
        ngrams = skew_join(ngrams, suffixes, ["suffix"]).drop("shorter")
        smoothed_prob = (count + prior_weight * suffix_prob) / (
            context_count + prior_weight
        )
        ngrams = materialize(ngrams.withColumn("own", smoothed_prob), "strings")

        suffix_residual = greatest(1 - F.sum(suffix_prob), lit(1e-15))
        residual = (context_count - F.sum(count) + prior_weight * suffix_residual) / (
            context_count + prior_weight
        )
        backoff = residual / suffix_residual
        divergence = F.sum(prob * log(prob / suffix_prob)) + residual * log(backoff)
        candidates = ngrams.groupBy("context", "seen").agg(
            backoff.alias("backoff"),
            (depth - F.max("depth")).alias("deeper"),
            (context_count * divergence >= min_divergence * F.count("*")).alias(
                "is_state"
            ),
        )
        states = (
            candidates.filter("is_state")
            .drop("is_state")
            .withColumnRenamed("seen", "count")
        )
        states = materialize(states, "states")

        has_state = isnotnull("backoff")
        level = skew_join(
            ngrams, states.select("context", "backoff"), ["context"]
        ).select(
            _extend_key("context").alias("key"),
            "count",
            "suffix",
            when(has_state, prob).otherwise(suffix_prob).alias("probability"),
            when(has_state, depth).otherwise(col("depth")).alias("depth"),
            (prob / suffix_prob / col("backoff")).alias("lift"),
        )
        return SuffixTree(
            (*self.levels, materialize(level, "level")), (*self.states, states)
        )

    def terms(self) -> Iterator[DataFrame]:
        """Yield the log10 ``gain`` and ``depth`` that each ``key`` contributes per occurrence.

        A state always applies its backoff weight, and the ``lift`` of a listed successor corrects
        that to the state's own estimate. Summed over a text's n-grams, the terms therefore equal
        the predictions of the longest matching states minus those of the root.
        """
        for level, states in zip(self.levels[1:], self.states, strict=True):
            yield level.filter("lift IS NOT NULL").selectExpr(
                "key", "count", "log10(lift) AS gain"
            )
            yield states.selectExpr(
                "context AS key", "count", "log10(backoff) AS gain", "deeper AS depth"
            )


def walk_levels(
    symbols: np.ndarray, starts: np.ndarray, bos_symbol: int, max_context: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-position context keys, n-gram keys and a validity mask for each non-root level.

    The texts are concatenated and begin at ``starts``. ``bos_symbol`` implicitly precedes each one.
    """
    ngrams = symbols
    is_valid = np.ones(len(symbols), bool)
    for depth in range(1, max_context + 1):
        contexts = np.roll(ngrams, 1)
        is_valid = np.roll(is_valid, 1)
        contexts[starts], is_valid[starts] = bos_symbol, depth == 1
        ngrams = keys_of(contexts, symbols)
        yield contexts, ngrams, is_valid


def keys_of(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending each symbol to its context."""
    return ((contexts << 1) | (contexts < 0)) ^ symbols


def context_key(key: Column, symbol: Column) -> Column:
    """Return the key of an n-gram with its last symbol removed."""
    rotated = key.bitwiseXOR(symbol)
    return shiftrightunsigned(rotated, 1).bitwiseOR(shiftleft(rotated, 63))


def _extend_key(context_col: str) -> Column:
    rotated = shiftleft(context_col, 1).bitwiseOR(shiftrightunsigned(context_col, 63))
    return rotated.bitwiseXOR(col("symbol"))
