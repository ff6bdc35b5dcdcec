"""Named queries that run each operator on a full table in a corpus folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from cartlake.llm import packing, pii, secret_scan, wordpiece
from cartlake.llm.classifier import fit_classifier
from cartlake.llm.embedding_duplicates import find_embedding_components
from cartlake.llm.language_model import fit_language_model, score_documents
from cartlake.llm.lattice import Vocabulary
from cartlake.llm.near_duplicates import find_duplicate_clusters
from cartlake.llm.quality import evaluate_quality
from cartlake.llm.segmentation import sample_segmentations
from cartlake.llm.spans import format_spans, filter_by_kind
from cartlake.llm.tables import (
    SENTENCEPIECE,
    WORD_BPE,
    read_corpus_table,
    resolve_tokenizer_path,
)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans in each document, with counts for the high-confidence kinds."""
    spans_df = pii.find_pii(_read_texts(spark, folder))
    return _build_span_report(
        spans_df, [recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS]
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secret spans in each document, with counts for the known patterns."""
    spans_df = secret_scan.find_secrets(_read_texts(spark, folder))
    return _build_span_report(spans_df, list(secret_scan.KNOWN_SECRET_PATTERNS))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules and classifier."""
    docs = _read_texts(spark, folder)
    classifier = fit_classifier(
        docs, read_corpus_table(spark, folder, "labels"), "quality"
    )
    return evaluate_quality(docs, classifier).drop("text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a language model trained on the corpus with a 20% holdout."""
    docs = _read_texts(spark, folder)
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    scores = score_documents(docs, fit_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical copy."""
    return find_duplicate_clusters(_read_texts(spark, folder))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count, connected component and keep flag."""
    return find_embedding_components(read_corpus_table(spark, folder, "embeddings"))


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the words, unknown words and greedy WordPiece tokens in each document."""
    vocabulary = wordpiece.read_vocabulary(
        resolve_tokenizer_path(SENTENCEPIECE, tokenizers)
    )
    return wordpiece.count_tokens(_read_texts(spark, folder), vocabulary).drop("text")


def sampled_segmentations(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Sample distinct SentencePiece encodings of each document, each with a round-trip check."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path(SENTENCEPIECE, tokenizers))
    return sample_segmentations(_read_texts(spark, folder), vocabulary)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document chunk's checksum and position in the packed training sequences."""
    tokenizer_path = resolve_tokenizer_path(WORD_BPE, tokenizers)
    chunks = packing.tokenize_and_split(
        _read_texts(spark, folder), tokenizer_path, by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.assign_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """List all spans, with counts and a digest for ``base_kinds``, which tuning does not affect."""
    spans = col("spans")
    return spans_df.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
