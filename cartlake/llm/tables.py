"""Corpus table and tokenizer file locations for the named queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources import files
from cartlake.sources.lake import read_lake

WORD_BPE = "word_bpe_49k.json"
SENTENCEPIECE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table."""
    return read_lake(spark, files.join(folder, f"{name}.parquet"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file is read only on the machine that submits the job.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
