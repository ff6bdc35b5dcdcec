"""Revenue by category and RFM scores by buyer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from cartlake.functions.nulls import all_not_null
from cartlake.functions.numbers import price_amount
from cartlake.functions.time import utc_date
from cartlake.items.history import values_in_force
from cartlake.items.properties import CATEGORY, PRICE, parse_state_value
from cartlake.operators.history import join_as_of
from cartlake.operators.joins import skew_join
from cartlake.operators.ranking import quantile_bins
from cartlake.orders.fact import MONEY_TYPE, order_fact, order_lines
from cartlake.sources.scratch import materialize

# Maps each RFM score column to the measure it is derived from.
SCORED_MEASURES = {
    "recency_score": "last_ordered",
    "frequency_score": "order_count",
    "monetary_score": "amount",
}


def category_revenue(events: DataFrame, props: DataFrame) -> DataFrame:
    """Aggregate daily orders and ``revenue`` by category, using point-in-time categories and prices.

    Unlike totals over the item fact, past days do not change when an item's category or price does.
    Lines without a category are grouped under null, and ``revenue`` covers only the ``priced_lines``.
    """
    item_history = values_in_force(props, CATEGORY, PRICE).withColumns(
        {
            CATEGORY: parse_state_value(CATEGORY, CATEGORY),
            PRICE: price_amount(col(PRICE)),
        }
    )
    return (
        join_as_of(
            order_lines(events).filter(all_not_null("date")), item_history, "itemid"
        )
        .groupBy(col("date").alias("day"), CATEGORY)
        .agg(
            count_distinct("transactionid").alias("order_count"),
            count("*").alias("line_count"),
            count(PRICE).alias("priced_lines"),
            F.sum(PRICE).cast(MONEY_TYPE).alias("revenue"),
        )
    )


def buyer_scores(events: DataFrame, props: DataFrame, bins: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``bins`` on recency, frequency and monetary value (RFM).

    A score is the buyer's exact quantile among all buyers. Orders without a timestamp are excluded.
    """
    orders = order_fact(events, props).filter(all_not_null("visitorid", "ordered_at"))
    totals = orders.groupBy("visitorid").agg(
        utc_date(F.max("ordered_at")).alias("last_ordered"),
        count("*").alias("order_count"),
        zeroifnull(F.sum("amount")).cast(MONEY_TYPE).alias("amount"),
    )
    scored = buyers = materialize(totals, "buyers")
    for score_col, measure_col in SCORED_MEASURES.items():
        scored = skew_join(
            scored, quantile_bins(buyers, measure_col, bins, score_col), [measure_col]
        )
    return scored.select(*buyers.columns, *SCORED_MEASURES)
