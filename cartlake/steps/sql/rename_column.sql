SELECT itemid, count(*) AS views FROM raw_events WHERE event = 'view' GROUP BY itemid
