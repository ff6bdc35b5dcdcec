"""The order fact table. Purchase events have no price, so it is looked up in the property history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from cartlake.functions.events import PURCHASE, is_event
from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import utc_date
from cartlake.items.history import daily_prices
from cartlake.operators.history import join_as_of

MONEY_TYPE = "decimal(28,2)"


def order_lines(events: DataFrame) -> DataFrame:
    """Return purchase events that have a transaction ID, with their UTC ``date``."""
    return events.filter(is_event(PURCHASE) & all_not_null("transactionid")).select(
        "transactionid",
        "visitorid",
        "itemid",
        "timestamp",
        utc_date("timestamp").alias("date"),
    )


def order_fact(events: DataFrame, props: DataFrame) -> DataFrame:
    """Build one row per order, pricing each line as of its purchase date.

    ``amount`` covers only the ``priced_lines`` and is null if there are none.
    """
    return (
        join_as_of(order_lines(events), daily_prices(props), "itemid")
        .groupBy("transactionid")
        .agg(
            F.min("visitorid").alias("visitorid"),
            F.min("timestamp").alias("ordered_at"),
            count("*").alias("line_count"),
            count_distinct("itemid").alias("item_count"),
            count("price").alias("priced_lines"),
            F.sum("price").cast(MONEY_TYPE).alias("amount"),
        )
    )
