"""Access to the shop's exported Parquet tables, the input to the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources import files
from cartlake.sources.datasets import CATS, EVENTS, PROPS, Dataset
from cartlake.sources.lake import read_lake

_LINES_SCHEMA = "file_name string, line_no bigint, line string"
_LINE_TABLES = {
    CATS.name: "cat_lines",
    EVENTS.name: "event_lines",
    PROPS.name: "prop_lines",
}


@dataclass(frozen=True)
class Exports:
    """Reader for the tables in an export folder, each stored as ``<table>.parquet``.

    ``raw_cats``, ``raw_events`` and ``raw_props`` hold deliveries parsed into fields.
    ``cat_lines``, ``event_lines`` and ``prop_lines`` hold deliveries as numbered CSV lines.
    """

    spark: SparkSession
    folder: str

    @property
    def cats(self) -> DataFrame:
        """The child-to-parent edges of the category tree."""
        return self.raw(CATS)

    @property
    def raw_events(self) -> DataFrame:
        """Events with epoch millisecond timestamps and a ``delivered`` date."""
        return self.raw(EVENTS)

    @property
    def raw_props(self) -> DataFrame:
        """Property history with epoch millisecond timestamps and a ``delivered`` date."""
        return self.raw(PROPS)

    @property
    def events(self) -> DataFrame:
        """Events in the lake schema, plus the ``delivered`` date."""
        return EVENTS.to_lake(self.raw_events)

    @property
    def props(self) -> DataFrame:
        """Property history in the lake schema, plus the ``delivered`` date."""
        return PROPS.to_lake(self.raw_props)

    @property
    def erasure_requests(self) -> DataFrame:
        """Visitor erasure requests with their ``requested`` date."""
        path = files.join(self.folder, "erasure_requests.parquet")
        return read_lake(self.spark, path, "visitorid bigint, requested date")

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read a raw dataset. The category tree is a full snapshot and has no delivery dates."""
        schema = dataset.schema if dataset is CATS else dataset.delivery_schema
        return read_lake(self.spark, self.raw_path(dataset), schema)

    def raw_path(self, dataset: Dataset) -> str:
        """Return the path that :meth:`raw` reads a dataset from."""
        return files.join(self.folder, f"raw_{dataset.name}.parquet")

    def lines(self, dataset_name: str) -> DataFrame:
        """Read the CSV lines of ``cats``, ``events`` or ``props``."""
        path = files.join(self.folder, f"{_LINE_TABLES[dataset_name]}.parquet")
        return read_lake(self.spark, path, _LINES_SCHEMA)
