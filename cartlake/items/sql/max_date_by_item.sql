WITH $lake
SELECT itemid, date AS max_date FROM current_props WHERE property = 'categoryid'
