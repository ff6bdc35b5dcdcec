"""Forecast daily views per category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    lit,
    median,
    sequence,
    try_divide,
    weekday,
)

from cartlake.functions.nulls import all_not_null
from cartlake.items.activity import aggregate_activity_by_date
from cartlake.items.properties import CATEGORY, get_current_categories
from cartlake.models.common import events_before
from cartlake.sources.scratch import materialize

HORIZON_DAYS = 14
LOOKBACK_DAYS = 42


def forecast_views(
    events: DataFrame,
    props: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return a ``forecast`` per ``day`` of the horizon for each category viewed before ``cutoff``.

    Most categories have too little data to estimate weekly seasonality, so the forecast is the
    shop-wide median views for that weekday (robust to promotions and outages) times the category's
    mean daily share. Category forecasts therefore sum to the shop-wide forecast. ``actual_views``
    holds the views observed in ``events`` on that day.
    """
    categories = get_current_categories(props.filter(col("date") < cutoff)).filter(
        all_not_null(CATEGORY)
    )
    daily_activity = aggregate_activity_by_date(
        events_before(events, cutoff + timedelta(days=horizon_days))
    )
    daily_views = materialize(
        daily_activity.filter(col("views") > 0)
        .join(categories, "itemid")
        .groupBy(CATEGORY, col("date").alias("day"))
        .agg(F.sum("views").alias("actual_views")),
        "category-views",
    )
    history = daily_views.filter(col("day") < cutoff)
    shop_totals = (
        history.filter(col("day") >= cutoff - timedelta(days=lookback_days))
        .groupBy("day")
        .agg(F.sum("actual_views").alias("shop_views"))
    )
    weekday_medians = shop_totals.groupBy(weekday("day").alias("weekday")).agg(
        median("shop_views").alias("usual_views")
    )
    share_sum = F.sum(col("actual_views") / col("shop_views")).alias("shares")
    mean_shares = (
        history.join(shop_totals, "day", "left")
        .groupBy(CATEGORY)
        .agg(share_sum)
        .withColumn(
            "usual_share", try_divide("shares", shop_totals.agg(count("*")).scalar())
        )
    )
    horizon = sequence(lit(cutoff), date_add(lit(cutoff), horizon_days - 1))
    return (
        mean_shares.withColumn("day", explode(horizon))
        .join(weekday_medians, weekday("day") == col("weekday"), "left")
        .join(daily_views, [CATEGORY, "day"], "left")
        .withColumn("forecast", col("usual_share") * col("usual_views"))
        .select(CATEGORY, "day", "forecast", "actual_views")
        .fillna(0)
    )
