SELECT itemid, event FROM raw_events
