"""Secret detection using known patterns and per-character-class entropy thresholds.

Each candidate string is scanned with a sliding window whose character counts and Shannon entropy
are updated incrementally, so a key is detected even inside a long, otherwise low-entropy string.
Everything is a column expression, so no shuffle or Python worker is needed.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    get,
    least,
    lit,
    log2,
    position,
    regexp_extract,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from cartlake.llm.columns import let, text_or_empty
from cartlake.llm.spans import merge_by_start, redact_documents, find_scored_matches

MIN_ASSIGNED_CHARS = 12

# Matches of these patterns bypass both the entropy check and the allow-list.
KNOWN_SECRET_PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}

CANDIDATE_ALPHABET = string.ascii_letters + string.digits + "+/_-"


@dataclass(frozen=True)
class CharacterClass:
    """A rule that flags candidates matching ``pattern`` if any ``window`` has ``min_bits`` entropy.

    A candidate shorter than the window is treated as a single window, and the threshold is scaled
    in proportion to the maximum entropy for its length.
    """

    name: str
    pattern: str
    window: int
    min_bits: float


# The first matching class applies. Strings of only single-case letters or only digits match none.
CHARACTER_CLASSES = (
    CharacterClass("hex", "^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]++$", 20, 3.0),
    CharacterClass("base32", "^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]++$", 20, 3.5),
    CharacterClass("base36", "^(?=.*[0-9])(?=.*[a-z])[0-9a-z_-]++$", 24, 3.7),
    CharacterClass("base64", "^(?=.*[a-z])(?=.+[A-Z])", 24, 4.0),
)

# Common false positives: UUIDs, integrity hashes, placeholders, alphabet or digit sequences, and
# identifiers or paths made of words and short numbers.
ALLOW_LIST = (
    "(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    "^sha(?:1|256|384|512)-",
    "(?i)changeme|dummy|example|placeholder|redacted|sample",
    "(?i)abcdefghij|0123456789",
    "^(?:[A-Z]?+[a-z]{3,}+|[A-Z][a-z]{2}|[0-9]{1,4}+(?![0-9])|[/_-][a-z]?+(?![a-z])|[/_-])++$",
)


def peak_entropy(candidate: Column, window: int, shrink: bool = False) -> Column:
    """Return the highest entropy, in bits per character, of any substring of length ``window``.

    For character counts c, the entropy is log2(window) - sum(c * log2(c)) / window, and each step
    changes only two terms of the sum. Strings shorter than the window return null, unless
    ``shrink`` is set, which reduces the window to the string's length.
    """
    terms = lit([0.0, *(count * math.log2(count) for count in range(1, window + 1))])

    def window_size(length: Column) -> Column:
        return least(length, lit(window)) if shrink else lit(window)

    def build_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return struct(
            counts.alias("counts"), term_sum.alias("load"), min_sum.alias("lowest")
        )

    def slide_window(state: Column, step: Column) -> Column:
        incoming = step["enters"]
        outgoing = step["leaves"]
        counts = state["counts"]
        prior_count = counts[incoming] - incoming.eqNullSafe(outgoing).cast("int")
        decrement = coalesce(
            terms[counts[outgoing]] - terms[counts[outgoing] - 1], lit(0.0)
        )
        term_sum = (
            state["load"] - decrement + terms[prior_count + 1] - terms[prior_count]
        )
        new_counts = transform(
            counts,
            lambda n, i: when(i == incoming, prior_count + 1)
            .when(i == outgoing, n - 1)
            .otherwise(n),
        )
        return build_state(
            new_counts,
            term_sum,
            least(state["lowest"], when(step["is_full"], term_sum)),
        )

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("enters"),
                get(symbols, i - window).alias("leaves"),
                (i >= window_size(F.size(symbols)) - 1).alias("is_full"),
            ),
        )

    alphabet = lit(CANDIDATE_ALPHABET)
    symbols = transform(
        split(candidate, ""), lambda character: position(character, alphabet)
    )
    zero_counts = array_repeat(lit(0), len(CANDIDATE_ALPHABET) + 1)
    initial_state = build_state(zero_counts, lit(0.0), lit(None).cast("double"))
    min_sum = aggregate(let(symbols, build_steps), initial_state, slide_window)[
        "lowest"
    ]
    size = window_size(F.length(candidate))
    return F.round(log2(size) - try_divide(min_sum, size), 6)


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return secret spans sorted by start offset, with known patterns first on ties.

    Spans of different kinds may overlap. Known patterns score 1, and an assignment's span includes
    the key name. High-entropy strings score their peak entropy divided by the window's maximum.
    """
    known_spans = [
        _known_pattern_spans(text, kind, pattern)
        for kind, pattern in KNOWN_SECRET_PATTERNS.items()
    ]
    return merge_by_start(
        [*known_spans, _high_entropy_spans(text, classes, allow_list)]
    )


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace a ``spans`` column with the secrets detected in ``text``.

    Rows are scanned independently. All rows, including duplicates, and all other columns are
    preserved. Null or empty text has no spans, long text is never truncated, and empty input
    returns an empty DataFrame.
    """
    return docs.withColumn("spans", secret_spans(text_or_empty(), classes, allow_list))


def redact_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace the secrets detected by :func:`find_secrets` with labels. Nulls stay null."""
    return redact_documents(docs, secret_spans(text_or_empty(), classes, allow_list))


def _known_pattern_spans(text: Column, kind: str, pattern: str) -> Column:
    def score(match: Column) -> Column:
        if kind != "assign":
            return lit(1.0)
        return when(
            F.length(regexp_extract(match, pattern, 1)) >= MIN_ASSIGNED_CHARS, 1.0
        )

    return find_scored_matches(text, kind, pattern, score)


def _high_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def score_entropy(candidate: Column, char_class: CharacterClass) -> Column:
        max_entropy = log2(least(F.length(candidate), lit(char_class.window)))
        threshold = char_class.min_bits * (max_entropy / log2(lit(char_class.window)))
        return let(
            peak_entropy(candidate, char_class.window, shrink=True),
            lambda entropy: when(entropy >= threshold, entropy / max_entropy),
        )

    def score(candidate: Column) -> Column:
        is_allowed = candidate.rlike(
            "|".join(f"(?:{entry})" for entry in allow_list) or "(?!)"
        )
        score_expr = when(is_allowed, lit(None))
        for char_class in classes:
            score_expr = score_expr.when(
                candidate.rlike(char_class.pattern),
                score_entropy(candidate, char_class),
            )
        return score_expr

    min_window = min(char_class.window for char_class in classes)
    return find_scored_matches(
        text, "entropy", rf"(?<![\w+/-])[\w+/-]{{{min_window},}}+", score
    )
