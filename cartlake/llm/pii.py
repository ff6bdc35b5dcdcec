"""PII detection: regexes find candidate spans, validators confirm them, context adjusts scores.

Everything is a column expression, so a scan needs no shuffle and no Python worker. The patterns
are possessive and anchored at the start of a run, which keeps matching linear-time on any text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from cartlake.llm.columns import let, text_or_empty, total
from cartlake.llm.spans import (
    merge_by_start,
    redact_documents,
    find_scored_matches,
    extract_context,
)

MIN_SCORE = 0.5
CHARS_BEFORE, CHARS_AFTER = 40, 20
SUPPORT_BONUS, DOUBT_PENALTY = 0.3, 0.2

# Words that suggest a number identifies an object rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of PII. ``prior`` is a valid match's score before context adjustment."""

    kind: str
    pattern: str
    prior: float
    supporting_words: tuple[str, ...]
    is_valid: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        """Return the valid matches with scores. A context window may include neighboring matches."""

        def score_with_context(matches: Column) -> Column:
            contexts = extract_context(text, matches, CHARS_BEFORE, CHARS_AFTER)
            scored = zip_with(matches, contexts, self._adjusted)
            return when(size(matches) == 0, matches).otherwise(scored)

        return let(
            find_scored_matches(text, self.kind, self.pattern, self._prior),
            score_with_context,
        )

    def _prior(self, match: Column) -> Column:
        return (
            when(self.is_valid(match), self.prior) if self.is_valid else lit(self.prior)
        )

    def _adjusted(self, span: Column, context: Column) -> Column:
        def contains_any(words: Sequence[str]) -> Column:
            return context.rlike(rf"(?iu)\b(?:{'|'.join(words)})\b").cast("int")

        score = span["score"] + SUPPORT_BONUS * contains_any(self.supporting_words)
        score = F.round(
            least(
                score - DOUBT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS), lit(1.0)
            ),
            2,
        )
        return span.withField("score", score)


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index_from_right % 2)
        return when(value > 9, value - 9).otherwise(value)

    return total(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an uppercase IBAN without spaces has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda card: length(card).between(14, 19) & passes_luhn(card),
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    compact = replace(match, lit(" "))
    return length(compact).between(15, 34) & passes_mod97(compact)


def _is_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)

# The format alone is sufficient evidence for these: context never lowers a score below MIN_SCORE.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("contact", "correo", "courriel", "email", "mail"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        ("address", "client", "host", "ip", "server"),
        _is_ipv4_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        ("amex", "card", "carte", "credit", "karte", "mastercard", "tarjeta", "visa"),
        _is_card,
    ),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.7, _PHONE_CONTEXT_WORDS, _is_phone
    ),
)

RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}| [0-9]{1,3})?(?!\w)",
        0.65,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
        _is_iban,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        ("social security", "ssn", "taxpayer"),
        _is_social_security_number,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9] .)"
        r"(?:[0-9]{3}\) ?|[0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the spans scoring at least ``min_score``, sorted by start and then recognizer order.

    Each kind is matched independently, so spans of different kinds may overlap. A match that fails
    validation is dropped, and its substrings are not retried.
    """
    spans = merge_by_start([recognizer.spans(text) for recognizer in recognizers])
    return F.filter(spans, lambda span: span["score"] >= min_score)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the PII in each ``text``, replacing any column of that name.

    Rows are scanned independently. All rows, including duplicates, and all other columns are
    preserved. A null or empty text has no spans, texts of any length are scanned in full, and empty
    input gives empty output.
    """
    return docs.withColumn("spans", pii_spans(text_or_empty(), recognizers, min_score))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans that :func:`find_pii` detects with labels. Null texts stay null."""
    return redact_documents(docs, pii_spans(text_or_empty(), recognizers, min_score))
