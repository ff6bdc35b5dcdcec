"""Helpers for starting and awaiting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartlake.sources import files
from cartlake.sources.versioned import Version, VersionedTables


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming query.

    Attributes:
        path: The checkpoint directory, on storage shared by all executors.
        every: A trigger interval such as ``"5 minutes"``. If unset, the query processes the
            available data and stops, which suits scheduled runs.
    """

    path: str
    every: str | None = None

    def part(self, name: str) -> "Progress":
        """Return a copy with a checkpoint subdirectory for one query of a multi-query job."""
        return replace(self, path=files.join(self.path, name))


def append_to_table(
    df: DataFrame, table_path: str, progress: Progress
) -> StreamingQuery:
    """Append a stream to a dedicated Parquet table.

    Readers rely on the file sink's metadata log, which hides files from uncommitted batches. It
    would also hide files from other writers, so a table that contains such files is rejected.
    """
    spark = df.sparkSession
    log_path = files.join(table_path, "_spark_metadata")
    if not files.exists(spark, log_path) and files.exists(
        spark, files.join(table_path, "*")
    ):
        raise ValueError(f"{table_path} holds files that no stream has written")
    _require_checkpoint_in_sync(
        spark, progress, table_path, files.exists(spark, files.join(log_path, "[0-9]*"))
    )
    return _start_query(
        df.writeStream.format("parquet").option("path", table_path), progress
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output: str,
    progress: Progress,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each batch and its id to ``process_batch``, which commits it to the ``output`` tables.

    The last batch may be replayed after a restart.
    """
    spark = df.sparkSession
    _require_checkpoint_in_sync(
        spark, progress, output, VersionedTables(spark, output).applied(_batch_id(0))
    )
    writer = df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch, batch_number: process_batch(batch, _batch_id(batch_number))
    )
    return _start_query(writer, progress)


def commit_each_batch(
    df: DataFrame,
    update: Callable[[DataFrame, Version, Version], None],
    output: str,
    progress: Progress,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply each batch exactly once to the versioned tables at ``output``.

    ``update`` receives the batch, the current version to read and the next version to write.
    """

    def commit_batch(batch: DataFrame, batch_id: str) -> None:
        tables = VersionedTables(batch.sparkSession, output)
        if tables.applied(batch_id):
            # Already committed, but the batch must still be consumed to update any upstream state.
            batch.write.format("noop").mode("overwrite").save()
            return
        with tables.commit(batch_id) as (old, new):
            update(batch, old, new)

    return for_each_batch(df, commit_batch, output, progress, output_mode)


def await_queries(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def _batch_id(batch_number: int) -> str:
    return f"batch-{batch_number}"


def _require_checkpoint_in_sync(
    spark: SparkSession, progress: Progress, output: str, has_output: bool
) -> None:
    """Raise if only one of the checkpoint and the output was reset, as rows would be lost."""
    has_offsets = files.exists(spark, files.join(progress.path, "offsets", "[0-9]*"))
    has_commits = files.exists(spark, files.join(progress.path, "commits", "[0-9]*"))
    if (has_output and not has_offsets) or (has_commits and not has_output):
        raise ValueError(
            f"the progress at {progress.path} does not belong to the output {output}"
        )


def _start_query(writer: DataStreamWriter, progress: Progress) -> StreamingQuery:
    trigger = (
        {"processingTime": progress.every} if progress.every else {"availableNow": True}
    )
    return writer.option("checkpointLocation", progress.path).trigger(**trigger).start()
