SELECT itemid, event, CAST(count(event) AS INT) AS event_count
FROM raw_events
GROUP BY itemid, event
