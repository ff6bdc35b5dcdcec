"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

from cartlake.llm import pii, queries
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    read_corpus_texts,
    make_docs_df,
    get_physical_plan,
    random_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

CARD = "4111 1111 1111 1111"


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    luhn_digits = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts: list[str], **options) -> list[tuple]:
    result_df = pii.find_pii(make_docs_df(spark, enumerate(texts)), **options)
    return [spans for (spans,) in collect_rows(result_df.select("spans"))]


def test_linear_time_patterns_match_reference_patterns(spark):
    parts = [
        *"a.@_+- (1\né\U0001f600",
        "b@c.d",
        "0255.",
        "256.",
        "1.2",
        CARD,
        "+49 30 1234567",
    ]
    texts = [
        *random_texts(1, parts, 3000),
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3." + "9" * 30,
    ]
    actual = collect_spans(spark, texts, recognizers=pii.HIGH_CONFIDENCE_RECOGNIZERS)
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(plain_spans, texts)
    )
    assert {span[0] for spans in actual for span in spans} == REFERENCE_RULES.keys()


def test_validators_filter_matches_and_context_adjusts_scores(spark):
    expected = {
        CARD: [("card", CARD, 0.8)],
        f"Visa: {CARD}": [("card", CARD, 1.0)],
        f"order {CARD}": [("card", CARD, 0.6)],
        f"visa{' ' * 40}{CARD}": [("card", CARD, 0.8)],
        "visa 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "GB82 WEST 1234 5698 7654 32": [("iban", "GB82 WEST 1234 5698 7654 32", 0.65)],
        "NL91ABNA0417164300 (IBAN)": [("iban", "NL91ABNA0417164300", 0.95)],
        "IBAN NL91ABNA0417164301": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.6)],
        "SSN 666-45-6789": [],
        "123-45-6789": [],
        "TÉLÉPHONE (202) 555-0100": [("local_phone", "(202) 555-0100", 0.6)],
        "call 202.555.0100": [("local_phone", "202.555.0100", 0.6)],
        "recall 202-555-0100": [],
        "call +1 (202) 555-0100": [("phone", "+1 (202) 555-0100", 1.0)],
    }
    assert expected == {
        text: [(kind, text[start:end], score) for kind, start, end, score in spans]
        for text, spans in zip(expected, collect_spans(spark, list(expected)))
    }


def test_context_window_extends_across_adjacent_matches(spark):
    # All numbers are synthetic.
    expected = {
        "SSN 123-45-6789, 234-56-7890": ["123-45-6789", "234-56-7890"],
        "\U0001f600 call 202-555-0100 or 202-555-0101": [
            "202-555-0100",
            "202-555-0101",
        ],
        "123-45-6789, 234-56-7890 (SSN)": ["123-45-6789", "234-56-7890"],
        "SSN 666-45-6789, 234-56-7890": ["234-56-7890"],
        f"SSN 123-45-6789{' ' * 25}234-56-7890": ["123-45-6789", "234-56-7890"],
        f"SSN 123-45-6789{' ' * 26}234-56-7890": ["123-45-6789"],
    }
    assert expected == {
        text: [text[start:end] for _, start, end, _ in spans]
        for text, spans in zip(expected, collect_spans(spark, list(expected)))
    }


def test_long_runs_and_many_matches_take_linear_time(spark):
    runs = [
        "a" * 500_000,
        "7" * 500_000,
        "1 " * 250_000,
        "+1" + " " * 500_000,
        "AB12" * 100_000,
    ]
    *spans_per_run, email_spans = collect_spans(
        spark, [*(f"{run}\nx@y.z" for run in runs), "é a@b.c " * 20_000]
    )
    assert [[span[:2] for span in spans] for spans in spans_per_run] == [
        [("email", len(run) + 1)] for run in runs
    ]
    assert [span[1] for span in email_spans] == list(range(2, 160_000, 8))


def test_preserves_edge_case_rows_and_extra_columns(spark):
    docs_df = with_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    result_df = pii.find_pii(docs_df)
    assert_rows_equal(result_df.drop("spans"), collect_rows(docs_df.drop("spans")))
    assert_rows_equal(result_df.select("spans").distinct(), [((),)])
    assert pii.find_pii(docs_df.limit(0)).isEmpty()


def test_redaction_replaces_only_detected_spans(spark):
    docs_df = make_docs_df(spark, [*EDGE_CASE_ROWS, (1, f"Pay {CARD}, says a@b.c.")])
    assert_rows_equal(
        pii.redact_pii(docs_df), [*EDGE_CASE_ROWS, (1, "Pay [CARD], says [EMAIL].")]
    )


def test_corpus_report_matches_reference_without_python_udfs_or_shuffle(spark, corpus):
    def summarize_spans(text: str) -> tuple:
        spans = plain_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    report_df = queries.personal_data(spark, corpus)
    assert_rows_equal(
        report_df,
        [(n, *summarize_spans(text)) for n, text in read_corpus_texts(corpus).items()],
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
