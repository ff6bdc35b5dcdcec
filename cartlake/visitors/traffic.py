"""The monthly traffic report, written in SQL to match how analysts query the lake."""

from pyspark.sql import DataFrame

from cartlake.sources.views import query_lake

# Aggregate events by item before joining the catalog, so hot items do not skew the join.
MONTHLY_TRAFFIC_SQL = """
WITH months AS (
  SELECT
    trunc(date_from_unix_date(int(floor(unix_seconds(timestamp) / 86400))), 'month') AS month_start,
    event, visitorid, itemid
  FROM lake_events
),
items AS (
  SELECT month_start, event, itemid, count(*) AS event_rows
  FROM months
  GROUP BY month_start, event, itemid
),
visitors AS (
  SELECT DISTINCT month_start, event, visitorid FROM months
)
SELECT
  month_start,
  event,
  sum(event_rows) AS event_rows,
  count(visitorid) AS visitors,
  count(itemid) AS item_count,
  sum(if(listed, event_rows, 0)) AS listed_rows
FROM (
  SELECT month_start, event, itemid, NULL AS visitorid, event_rows, listed
  FROM items
  LEFT JOIN (SELECT DISTINCT itemid, true AS listed FROM lake_props) USING (itemid)
  UNION ALL
  SELECT month_start, event, NULL, visitorid, 0, false FROM visitors
)
GROUP BY month_start, event
"""


def monthly_traffic(events: DataFrame, props: DataFrame) -> DataFrame:
    """Count rows, visitors, items and rows for catalog items, by month and event name."""
    tables = {"lake_events": events, "lake_props": props}
    return query_lake(events.sparkSession, MONTHLY_TRAFFIC_SQL, tables)
