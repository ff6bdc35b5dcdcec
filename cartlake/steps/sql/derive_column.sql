WITH $lake
SELECT ts AS "timestamp", visitorid, event, itemid, transactionid, delivered FROM lake_events
