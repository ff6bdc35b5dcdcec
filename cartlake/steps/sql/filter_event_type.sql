SELECT itemid, 'transaction' AS event, count(*) AS event_count
FROM raw_events
WHERE event = 'transaction'
GROUP BY itemid
