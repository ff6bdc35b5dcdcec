"""Timeliness and completeness checks for daily deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    map_from_arrays,
    percentile,
    posexplode,
    sequence,
    when,
)

from cartlake.functions.events import COUNT_COLUMNS, COUNTS, count_events
from cartlake.functions.time import utc_date
from cartlake.operators.copies import count_duplicates, union_all
from cartlake.operators.histograms import histogram_percentiles


def late_arrivals(
    events: DataFrame, props: DataFrame, max_lag_days: int = 1
) -> DataFrame:
    """Count each delivery's undated, future-dated and late (over ``max_lag_days`` old) rows.

    ``p99_lag`` is the 99th percentile lag of the delivery's dated rows, in days: the lookback
    window a load needs to capture nearly all of them.
    """
    datasets = {
        "events": events.withColumn("date", utc_date("timestamp")),
        "props": props,
    }
    lags = union_all(
        df.select(
            lit(name).alias("dataset"),
            "delivered",
            datediff("delivered", "date").alias("lag"),
        )
        for name, df in datasets.items()
    )
    lag = col("lag")
    checks = {
        "undated_rows": lag.isNull(),
        "future_rows": lag < 0,
        "late_rows": lag > max_lag_days,
    }
    return histogram_percentiles(
        count_duplicates(lags),
        ["dataset", "delivered"],
        "lag",
        "copies",
        {"p99_lag": 99},
        F.sum("copies").alias("row_count"),
        *(
            F.sum(when(cond, col("copies")).otherwise(0)).alias(name)
            for name, cond in checks.items()
        ),
    )


def volume_anomalies(
    events: DataFrame, baseline_days: int = 14, tolerance: float = 0.5
) -> DataFrame:
    """Compare the daily delivered volume of each counted event type with its trailing median.

    A day is ``unusual`` if it deviates from that baseline by more than ``tolerance`` times the
    baseline. Days with no deliveries are zero-filled, since they are the most important anomalies.
    """
    counts = map_from_arrays(lit(list(COUNT_COLUMNS)), array(*COUNTS))
    event_window = Window.partitionBy("event").orderBy("delivered")
    gap_end = coalesce(date_sub(lead("delivered").over(event_window), 1), "delivered")
    daily_counts = (
        events.groupBy("delivered")
        .agg(*count_events())
        .select("delivered", explode(counts).alias("event", "rows"))
        .withColumn("days", sequence("delivered", gap_end))
        .select(posexplode("days").alias("days_quiet", "delivered"), "event", "rows")
        .withColumn(
            "event_rows", when(col("days_quiet") == 0, col("rows")).otherwise(0)
        )
        .drop("days_quiet", "rows")
    )
    lookback = event_window.rowsBetween(-baseline_days, -1)
    baseline = when(
        count("*").over(lookback) == baseline_days,
        percentile("event_rows", 0.5).over(lookback),
    )
    is_anomaly = F.abs(col("event_rows") - col("baseline")) > tolerance * col(
        "baseline"
    )
    return daily_counts.withColumn("baseline", baseline).withColumn(
        "unusual", is_anomaly.eqNullSafe(True)
    )
