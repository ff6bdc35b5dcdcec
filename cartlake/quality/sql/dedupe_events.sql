SELECT * EXCLUDE (delivered), min(delivered) AS first_delivered, count(*) AS copies
FROM raw_events
GROUP BY ALL
