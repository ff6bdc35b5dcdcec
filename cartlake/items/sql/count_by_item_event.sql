SELECT itemid, event, count(event) AS event_count
FROM raw_events
GROUP BY itemid, event
ORDER BY itemid NULLS FIRST
