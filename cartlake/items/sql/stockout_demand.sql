WITH $lake,
stock AS (SELECT * FROM daily_props WHERE property = 'available'),
starts AS (
  SELECT itemid, date AS out_from FROM stock
  QUALIFY number = 0 AND lag(number) OVER (PARTITION BY itemid ORDER BY date) IS DISTINCT FROM 0
),
periods AS (
  SELECT itemid, out_from, (
    SELECT min(date) FROM stock
    WHERE stock.itemid = starts.itemid AND date > out_from AND number IS DISTINCT FROM 0
  ) AS out_to
  FROM starts
)
SELECT p.itemid, out_from, out_to, $event_counts
FROM periods p
LEFT JOIN lake_events e
  ON e.itemid = p.itemid AND e.date >= out_from AND e.date < coalesce(out_to, DATE 'infinity')
GROUP BY p.itemid, out_from, out_to
