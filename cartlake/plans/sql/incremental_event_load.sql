WITH $lake
SELECT
  date AS event_date, count(*) AS event_rows, count(DISTINCT visitorid) AS visitors,
  CAST(count(DISTINCT [delivered < DATE '2024-04-22', delivered <= DATE '2024-04-28']) AS INT)
    AS loads
FROM lake_events
GROUP BY date
