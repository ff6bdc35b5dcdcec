"""Late-data handling for streams that evict state.

With a watermark based on the maximum event time, a single clock running ten years ahead would drop
every subsequent row. Lateness is therefore measured against each row's own delivery date, and state
eviction follows the latest delivery date.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, unix_date, unix_seconds

from cartlake.functions.time import DAY, epoch_date, utc_date
from cartlake.sources.datasets import EVENTS
from cartlake.sources.versioned import Version

logger = logging.getLogger(__name__)

MAX_DAYS_LATE = 7


def is_on_time(max_days_late: int) -> Column:
    """Return whether a row was delivered 0 to ``max_days_late`` days after its event date."""
    days_late = datediff("delivered", epoch_date("timestamp"))
    return days_late.between(0, max_days_late).eqNullSafe(True)


def filter_on_time_events(raw_events: DataFrame, max_days_late: int) -> DataFrame:
    """Return the on-time events, converted to the lake schema."""
    return EVENTS.to_lake(raw_events.filter(is_on_time(max_days_late)))


def get_last_delivery_date(version: Version) -> date | None:
    """Return the latest delivery date recorded as of this version."""
    day = version.notes.get("last_delivered")
    return day and date.fromisoformat(day)


def record_deliveries(batch: DataFrame, new: Version) -> date | None:
    """Update the last delivery date and return the batch's earliest delivery date, if any."""
    min_date, max_date = batch.agg(F.min("delivered"), F.max("delivered")).first()
    if max_date:
        new.notes["last_delivered"] = str(
            max(max_date, get_last_delivery_date(new) or max_date)
        )
    return min_date


def divert_late_events(batch: DataFrame, new: Version, max_days_late: int) -> DataFrame:
    """Append events behind the watermark to the ``overtaken`` table and return the rest.

    These events were on time for their delivery, but it arrived out of order and they predate the
    retained state. Including them requires reprocessing all deliveries.
    """
    prev_max_date = get_last_delivery_date(new)
    batch_min_date = record_deliveries(batch, new)
    if not (prev_max_date and batch_min_date and batch_min_date < prev_max_date):
        return batch
    is_late = datediff(lit(prev_max_date), utc_date("timestamp")) > max_days_late
    logger.warning(
        "%s landed after %s; see %s/overtaken", batch_min_date, prev_max_date, new.root
    )
    new.append("overtaken", batch.filter(is_late))
    return batch.filter(~is_late)


def is_within_watermark(
    state: DataFrame, time_col: str, seconds: int, max_days_late: int
) -> Column:
    """Return whether an on-time event dated at most ``seconds`` after ``time_col`` can still arrive.

    This is the watermark for jobs that keep their state in a table. It follows the latest
    ``delivered`` date in ``state``.
    """
    watermark_day = unix_date(state.agg(F.max("delivered")).scalar()) - max_days_late
    return (unix_seconds(time_col) + seconds) / DAY >= watermark_day
