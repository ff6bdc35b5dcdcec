SELECT itemid, $event_counts
FROM (SELECT DISTINCT itemid FROM raw_props) LEFT JOIN raw_events USING (itemid)
GROUP BY itemid
