"""Turn raw documents into training sequences: filter, deduplicate, redact and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT

Each stage takes the session, the full output of the previous stage, and the corpus folder. Every
stage except the last returns documents.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from cartlake.llm import packing
from cartlake.llm.classifier import fit_classifier
from cartlake.llm.near_duplicates import drop_near_duplicates
from cartlake.llm.quality import filter_by_quality
from cartlake.llm.secret_scan import redact_secrets
from cartlake.llm.tables import WORD_BPE, read_corpus_table, resolve_tokenizer_path
from cartlake.session import build_session
from cartlake.sources.scratch import IterativeMaterializer


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or by a classifier trained on ``labels``.

    Null and empty texts are dropped. Remaining rows are unchanged, including duplicates and rows
    with a null id.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    return filter_by_quality(docs, fit_classifier(docs, labels, "quality"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Identical rows are duplicates, null and blank texts form one cluster, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``, preserving rows and nulls."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and assign every chunk of token ids a position in a sequence.

    Null or empty text yields only the EOS token. ``packing.assemble_sequences`` joins the chunks.
    """
    chunks = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_BPE), by_word=True
    )
    return packing.assign_to_sequences(chunks).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scans", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents``, materializing the output between stages.

    Every stage reads texts in full, ignores extra columns regardless of their names, and returns
    empty output for empty input.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    materializer = IterativeMaterializer("documents")
    for _, stage in upstream_stages:
        docs = materializer.store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the placed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
