WITH $lake
SELECT itemid, TRY_CAST(number AS INT) AS available FROM latest_props WHERE property = 'available'
