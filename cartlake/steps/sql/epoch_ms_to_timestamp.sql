WITH $lake
SELECT millis AS "timestamp", ts AS event_time FROM lake_events
