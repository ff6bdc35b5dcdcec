"""Tests for span offsets, prefix scans and redaction in column expressions."""

from itertools import accumulate

from pyspark.sql.functions import col, greatest

from cartlake.llm.columns import prefix_scan
from cartlake.llm.spans import SPANS_SCHEMA, redact_spans
from tests.support import collect_rows, table


def test_prefix_scan_matches_accumulate_across_array_lengths(spark):
    arrays = [[(n * 7) % 5 for n in range(length)] for length in range(35)]
    df = table(spark, "a array<int>", [(values,) for values in arrays])
    assert collect_rows(
        df.select(prefix_scan(col("a")), prefix_scan(col("a"), greatest))
    ) == [
        (tuple(accumulate(values)), tuple(accumulate(values, max))) for values in arrays
    ]


def test_redaction_merges_overlaps_and_counts_code_points(spark):
    cases = [
        ("abcdefgh", [("x", 0, 2), ("y", 2, 4)], "[X][Y]efgh"),
        ("abcdefgh", [("x", 1, 7), ("y", 2, 3), ("z", 5, 8)], "a[X]"),
        ("abcdefgh", [("x", 1, 2), ("y", 1, 5)], "a[X]fgh"),
        ("﻿\U0001f600ab﻿é", [("x", 2, 4)], "﻿\U0001f600[X]﻿é"),
        ("", [], ""),
        (None, [], None),
    ]
    rows = [(text, [(*span, 1.0) for span in spans]) for text, spans, _ in cases]
    df = table(spark, f"text string, spans {SPANS_SCHEMA}", rows)
    assert collect_rows(df.select(redact_spans(col("text"), col("spans")))) == [
        c[2:] for c in cases
    ]
