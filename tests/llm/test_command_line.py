"""Tests for running a named query from the command line."""

import pytest
from pyspark.errors import AnalysisException

from cartlake.llm.__main__ import main
from tests.llm.texts import read_corpus_texts


def test_query_writes_output_and_fails_if_path_exists(spark, corpus, tmp_path):
    argv = ["token_counts", corpus, str(tmp_path / "counts")]
    main(argv)
    assert spark.read.parquet(argv[-1]).count() == len(read_corpus_texts(corpus))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv)
