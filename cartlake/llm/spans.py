"""Finding, listing and blanking spans of a text with SQL functions alone.

A span is a struct of ``kind``, ``start``, ``end`` and ``score``. Positions count code points from
0, and the end is exclusive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from cartlake.llm.columns import extract_substrings, let, prefix_scan, text_or_empty

SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,score:double>>"

# Scores a match. Null rejects it.
Scorer = Callable[[Column], Column]


def find_scored_matches(text: Column, kind: str, pattern: str, score: Scorer) -> Column:
    """A span for each leftmost non-overlapping match that ``score(match)`` accepts.

    Matches and the gaps between them tile the text, so positions are running sums of lengths.
    """

    def span(match: Column, end: Column) -> Column:
        return struct(lit(kind), end - F.length(match), end, score(match))

    def locate(matches: Column, gaps: Column) -> Column:
        steps = transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
        return let(
            prefix_scan(steps),
            lambda ends: transform(matches, lambda m, i: span(m, ends[i])),
        ).cast(SPANS_SCHEMA)

    def accepted(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: locate(matches, gaps))
        return when(
            F.size(matches) > 0, F.filter(spans, lambda s: isnotnull(s["score"]))
        )

    found = let(regexp_extract_all(text, lit(pattern), 0), accepted)
    return coalesce(found, array().cast(SPANS_SCHEMA))


def extract_context(text: Column, spans: Column, before: int, after: int) -> Column:
    """For each span, so many characters before and after it, with a space in place of the span."""

    def sides(span: Column) -> Column:
        start, end = span["start"], span["end"]
        bounds = [(greatest(start - before, lit(0)), start), (end, end + after)]
        return array(*(struct(a.alias("start"), b.alias("end")) for a, b in bounds))

    def paired(parts: Column) -> Column:
        return transform(
            spans, lambda _, i: concat_ws(" ", parts[2 * i], parts[2 * i + 1])
        )

    return let(extract_substrings(text, flatten(transform(spans, sides))), paired)


def merge_by_start(lists: Sequence[Column]) -> Column:
    """Merge lists of spans by their starts. Spans that start together keep the lists' order."""
    return array_sort(concat(*lists), lambda a, b: a["start"] - b["start"])


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` in place of each of its spans, which must be in order of start.

    Spans that overlap are blanked together, under the kind of the first.
    """

    def blank(found: Column, reach: Column) -> Column:
        def gap(start: Column, i: Column) -> Column:
            end = coalesce(get(found, i)["start"], F.length(text))
            return struct(start.alias("start"), greatest(start, end).alias("end"))

        def label(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= reach[i], format_string("[%s]", upper(span["kind"]))
            )

        kept = extract_substrings(text, transform(reach, gap))
        labels = transform(found, label)
        return array_join(zip_with(kept, labels, lambda a, b: concat_ws("", a, b)), "")

    def rewrite(found: Column) -> Column:
        reach = prefix_scan(array_prepend(found["end"], 0), greatest)
        return when(F.size(found) == 0, text).otherwise(
            let(reach, lambda r: blank(found, r))
        )

    return let(spans, rewrite)


def redact_documents(docs: DataFrame, spans: Column) -> DataFrame:
    """The same rows and columns with the spans blanked. An integer ``n_chars`` follows suit."""
    blanked = {"text": redact_spans(make_valid_utf8("text"), spans)}
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return docs.withColumns(blanked)
    size = col("n_chars")
    length = F.length(text_or_empty())
    return docs.withColumns({**blanked, "n_chars": size - length}).withColumn(
        "n_chars", size + length
    )
