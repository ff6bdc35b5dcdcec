"""The shop's three exported datasets and their conversions to the lake schema.

The source has no key constraints: any field may be null and any row may be duplicated.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartlake.functions.time import epoch_date, epoch_timestamp


@dataclass(frozen=True)
class Dataset:
    """Definition of an exported dataset.

    Attributes:
        name: Folder name in the source and the lake, and table name in the warehouse.
        fields: Source field names, in order, mapped to their Spark types.
        to_lake: Converts raw rows one-to-one to the lake schema, preserving extra columns.
        files: Default number of files in the lake table.
    """

    name: str
    fields: Mapping[str, str]
    to_lake: Callable[[DataFrame], DataFrame]
    files: int

    @property
    def header(self) -> str:
        """The expected CSV header line."""
        return ",".join(self.fields)

    @property
    def schema(self) -> str:
        """The source schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )

    @property
    def delivery_schema(self) -> str:
        """The source schema plus ``delivered``, the arrival date of each row's file."""
        return f"{self.schema}, delivered date"


def _to_lake_events(raw: DataFrame) -> DataFrame:
    return raw.withColumn("timestamp", epoch_timestamp("timestamp"))


def _to_lake_props(raw: DataFrame) -> DataFrame:
    return raw.withColumn("date", epoch_date("timestamp")).drop("timestamp")


CATS = Dataset(
    name="cats",
    fields={"categoryid": "bigint", "parentid": "bigint"},
    to_lake=lambda raw: raw,
    files=4,
)
EVENTS = Dataset(
    name="events",
    fields={
        "timestamp": "bigint",
        "visitorid": "bigint",
        "event": "string",
        "itemid": "bigint",
        "transactionid": "bigint",
    },
    to_lake=_to_lake_events,
    files=24,
)
PROPS = Dataset(
    name="props",
    fields={
        "timestamp": "bigint",
        "itemid": "bigint",
        "property": "string",
        "value": "string",
    },
    to_lake=_to_lake_props,
    files=24,
)
DATASETS = {dataset.name: dataset for dataset in (CATS, EVENTS, PROPS)}
