WITH $csv_lines,
marked AS (
  SELECT *, line_no <> 1 AND replace(line, ' ', '') <> '' AS is_data FROM all_lines
),
traced AS (
  SELECT *, min(file_name) OVER (PARTITION BY dataset, line, is_data) AS first_file FROM marked
)
SELECT
  dataset, file_name, bool_or(line_no = 1 AND line = header) AS header_ok,
  count(*) FILTER (WHERE is_data) AS data_lines,
  count(*) FILTER (WHERE line_no <> 1 AND NOT is_data) AS blank_lines,
  count(*) FILTER (WHERE is_data AND first_file < file_name) AS seen_before
FROM traced
GROUP BY dataset, file_name
