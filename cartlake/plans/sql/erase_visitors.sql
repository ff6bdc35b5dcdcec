WITH $lake
SELECT ts AS "timestamp", visitorid, event, itemid, transactionid
FROM lake_events e
WHERE NOT EXISTS (
  SELECT 1 FROM erasure_requests r WHERE r.visitorid = e.visitorid AND requested <= '2024-05-06'
)
