WITH calendar AS (
  SELECT unnest(generate_series(min(delivered), max(delivered), INTERVAL 1 DAY))::DATE AS day
  FROM raw_events
),
slots AS (
  SELECT day AS delivered, unnest(['view', 'addtocart', 'transaction']) AS event FROM calendar
),
volumes AS (
  SELECT delivered, event, count(e.event) AS event_rows
  FROM slots LEFT JOIN raw_events e USING (delivered, event)
  GROUP BY delivered, event
),
baselines AS (
  SELECT *, CASE WHEN count(*) OVER w = 14 THEN median(event_rows) OVER w END AS baseline
  FROM volumes
  WINDOW w AS (PARTITION BY event ORDER BY delivered ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, (event_rows > 1.5 * baseline OR event_rows < 0.5 * baseline) IS TRUE AS unusual
FROM baselines
