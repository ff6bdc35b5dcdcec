WITH $lake, $valued_orders,
buyers AS (
  SELECT
    visitorid, CAST(max(ordered_at) AS DATE) AS last_ordered, count(*) AS order_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount
  FROM valued_orders
  WHERE visitorid IS NOT NULL AND ordered_at IS NOT NULL
  GROUP BY visitorid
)
SELECT
  *,
  (1 + 5 * (rank() OVER (ORDER BY last_ordered) - 1) // count(*) OVER ())::INT AS recency_score,
  (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
  (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS monetary_score
FROM buyers
