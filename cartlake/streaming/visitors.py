"""Streaming sessionization and cart conversions.

If a daily delivery arrives out of order, events behind the watermark go to the ``overtaken`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.events import CART, PURCHASE, is_event
from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import HOUR, seconds_between
from cartlake.operators.copies import explode_duplicates
from cartlake.operators.joins import repartition_for_fanout
from cartlake.operators.timelines import with_lookahead
from cartlake.sources.versioned import Version, VersionedTables
from cartlake.streaming.lateness import (
    MAX_DAYS_LATE,
    is_within_watermark,
    filter_on_time_events,
    divert_late_events,
)
from cartlake.streaming.run import Progress, commit_each_batch
from cartlake.visitors.funnel import VISITOR_ITEM_KEYS
from cartlake.visitors.sessions import (
    SESSION_GAP_SECONDS,
    merge_session_fragments,
    session_fragments,
)


def sessions(
    raw_events: DataFrame,
    output: str,
    progress: Progress,
    gap_seconds: int = SESSION_GAP_SECONDS,
    max_days_late: int = MAX_DAYS_LATE,
) -> StreamingQuery:
    """Maintain a table of sessions, which on-time events may still extend or merge.

    Spark's session windows emit a session only after the watermark passes it, over a week later.
    Here open sessions are kept in a small table that each batch rewrites, so they are visible
    immediately. Sessions that on-time events can no longer affect are appended to a second table.
    """

    def merge_batch(batch: DataFrame, old: Version, new: Version) -> None:
        batch = divert_late_events(batch, new, max_days_late)
        last_delivered = F.max("delivered").alias("delivered")
        fragments = session_fragments(batch, gap_seconds, last_delivered)
        state = old.read("open", fragments.schema)
        is_open = is_within_watermark(state, "ended_at", gap_seconds, max_days_late)
        new.append("closed", state.filter(~is_open))
        open_fragments = state.filter(is_open).unionByName(fragments)
        new.replace(
            open=merge_session_fragments(
                open_fragments, gap_seconds, last_delivered
            ).drop("session_no")
        )

    on_time_events = filter_on_time_events(raw_events, max_days_late)
    events = on_time_events.select("visitorid", "timestamp", "event", "delivered")
    return commit_each_batch(events, merge_batch, output, progress)


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Read all sessions written by :func:`sessions`, including open ones."""
    version = VersionedTables(spark, output).current()
    all_sessions = version.read_appended("closed").unionByName(version.read("open"))
    return all_sessions.select(
        "visitorid", "started_at", "ended_at", "event_rows", "purchased"
    )


def cart_conversions(
    raw_events: DataFrame,
    output: str,
    progress: Progress,
    within_seconds: int = HOUR,
    max_days_late: int = MAX_DAYS_LATE,
) -> StreamingQuery:
    """Append each pair of a cart addition and a purchase that follows within ``within_seconds``.

    Either may arrive first, so both are buffered in a state table while an on-time event could
    still match them. A batch join on that table is several times faster than a stream-stream join,
    which reads and writes state row by row, and it can pre-aggregate duplicates before the join.
    """

    def match_conversions(batch: DataFrame, old: Version, new: Version) -> None:
        batch = divert_late_events(batch, new, max_days_late)
        incoming = batch.groupBy(batch.drop("delivered").columns).agg(
            count("*").alias("copies"),
            F.max("delivered").alias("delivered"),
            lit(True).alias("is_new"),
        )
        state = old.read("waiting", incoming.schema).withColumn("is_new", lit(False))
        unexpired = state.filter(
            is_within_watermark(state, "timestamp", within_seconds, max_days_late)
        )
        (buffered,) = new.replace(waiting=unexpired.unionByName(incoming))
        new.append("matches", _new_matches(buffered, within_seconds).hint("rebalance"))

    funnel_events = filter_on_time_events(raw_events, max_days_late).filter(
        is_event(CART, PURCHASE) & all_not_null(*VISITOR_ITEM_KEYS)
    )
    return commit_each_batch(funnel_events, match_conversions, output, progress)


def read_cart_conversions(spark: SparkSession, output: str) -> DataFrame:
    """Read the cart-purchase pairs written by :func:`cart_conversions`."""
    return VersionedTables(spark, output).current().read_appended("matches")


def _new_matches(buffered: DataFrame, within_seconds: int) -> DataFrame:
    """Return cart-purchase pairs with at least one new side, once per combination of duplicates.

    The join key includes the time block, so a hot visitor-item key is spread across tasks.
    """
    join_keys = [*VISITOR_ITEM_KEYS, "block"]
    carts = repartition_for_fanout(
        with_lookahead(buffered.filter(is_event(CART)), 0), join_keys
    ).alias("cart")
    purchases = with_lookahead(
        buffered.filter(is_event(PURCHASE)), within_seconds
    ).alias("purchase")
    delay = seconds_between("cart.timestamp", "purchase.timestamp")
    return explode_duplicates(
        carts.join(purchases, join_keys)
        .filter(
            delay.between(0, within_seconds) & expr("cart.is_new OR purchase.is_new")
        )
        .select(
            *VISITOR_ITEM_KEYS,
            col("cart.timestamp").alias("carted_at"),
            col("purchase.timestamp").alias("purchased_at"),
            "purchase.transactionid",
            delay.cast("int").alias("delay_seconds"),
            (col("cart.copies") * col("purchase.copies")).alias("copies"),
        )
    )
