SELECT "timestamp", "timestamp" // 1000 AS seconds FROM raw_events
