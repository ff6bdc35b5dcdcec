WITH $lake
SELECT itemid, number AS categoryid FROM latest_props WHERE property = 'categoryid'
