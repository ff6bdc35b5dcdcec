WITH judged AS (
  SELECT
    *,
    ("timestamp" // 1000 BETWEEN -62135596800 AND 253402300799) IS TRUE AS timed,
    list_filter([
      CASE WHEN NOT timed THEN 'no_time' END,
      CASE WHEN timed AND "timestamp" // 1000 >= epoch(delivered + 1) THEN 'future' END,
      CASE WHEN visitorid IS NULL THEN 'no_visitor' END,
      CASE WHEN (event IN ('view', 'addtocart', 'transaction')) IS NOT TRUE
        THEN 'unknown_event' END,
      CASE WHEN itemid IS NULL THEN 'no_item' END,
      CASE WHEN itemid IS NOT NULL AND listed IS NULL THEN 'unknown_item' END,
      CASE WHEN (event IS NOT DISTINCT FROM 'transaction') = (transactionid IS NULL)
        THEN 'order_mismatch' END
    ], lambda failed: failed IS NOT NULL) AS failed_rules
  FROM raw_events LEFT JOIN (SELECT DISTINCT itemid, true AS listed FROM raw_props) USING (itemid)
)
SELECT * EXCLUDE (timed, listed) FROM judged WHERE len(failed_rules) > 0
