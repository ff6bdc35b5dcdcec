WITH $lake
SELECT millis AS "timestamp", CAST(ts AS TEXT) AS event_time FROM lake_events
