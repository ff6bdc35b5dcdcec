WITH $lake,
seen AS (
  SELECT visitorid, event, date,
    CAST(date_trunc('week', min(date) OVER (PARTITION BY visitorid)) AS DATE) AS cohort_week
  FROM lake_events
  WHERE visitorid IS NOT NULL AND date IS NOT NULL
),
sizes AS (SELECT cohort_week, count(DISTINCT visitorid) AS size FROM seen GROUP BY cohort_week)
SELECT
  cohort_week, CAST((date - cohort_week) // 7 AS INT) AS weeks_since,
  count(DISTINCT visitorid) AS active_visitors,
  count(DISTINCT visitorid) FILTER (WHERE event = 'transaction') AS buyers,
  count(DISTINCT visitorid) / size AS retention
FROM seen JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, size
