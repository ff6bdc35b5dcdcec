-- All CSV lines, and the data lines with their fields as text and as numbers.
all_lines AS (
  SELECT 'cats' AS dataset, 'categoryid,parentid' AS header, * FROM cat_lines
  UNION ALL
  SELECT 'events', 'timestamp,visitorid,event,itemid,transactionid', * FROM event_lines
  UNION ALL
  SELECT 'props', 'timestamp,itemid,property,value', * FROM prop_lines
),
split_lines AS (
  SELECT
    *,
    [
      nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '\"', '"') ELSE f END, '')
      FOR f IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)
    ] AS fields
  FROM all_lines
  WHERE line_no <> 1 AND replace(line, ' ', '') <> ''
),
data_lines AS (
  SELECT
    *,
    [CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS BIGINT) END FOR f IN fields]
      AS numbers
  FROM split_lines
)
