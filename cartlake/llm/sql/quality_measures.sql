-- The measures and the fixed rules. The classifier's verdict cannot be stated here.
WITH texts AS (
  SELECT
    doc_id,
    coalesce(text, '') AS whole,
    regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
      AS lines
  FROM documents
),
windows AS (
  SELECT
    doc_id,
    unnest(range(1, len(words) - 6)) AS start,
    unnest([array_to_string(words[n:n + 7], ' ') FOR n IN range(1, len(words) - 6)]) AS run
  FROM texts
),
repeats AS (
  SELECT doc_id, unnest(range(start, start + 8)) AS place
  FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
)
SELECT
  doc_id,
  len(words) AS n_words,
  length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
  len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines,
  coalesce(repeated, 0) AS n_repeat_words,
  n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS repeated FROM repeats GROUP BY doc_id)
  USING (doc_id)
