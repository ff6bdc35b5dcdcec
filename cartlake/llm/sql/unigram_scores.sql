-- The counts and the score without context. The suffix tree's score cannot be stated here.
WITH RECURSIVE checksums (doc_id, digits, bit, crc) AS (
  -- CRC-32 of the id as text, one bit at a time.
  SELECT doc_id, CAST(doc_id AS VARCHAR), 0, CAST(4294967295 AS BIGINT) FROM documents
  UNION ALL
  SELECT
    doc_id, digits, bit + 1,
    xor(crc >> 1, 3988292384 * (xor(crc, ascii(digits[bit // 8 + 1]) >> (bit % 8)) & 1))
  FROM checksums
  WHERE bit < 8 * length(digits)
),
tokens AS (
  SELECT
    doc_id,
    xor(crc, 4294967295) % 5 = 1 AS held_out,
    unnest(list_append(regexp_extract_all(
      translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x20\x09-\x0D]+'
    ), '')) AS token
  FROM documents JOIN checksums USING (doc_id)
  WHERE bit = 8 * length(digits)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT
  doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
  (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
  sum(log10(
    (coalesce(seen, 0) + 0.5) / (SELECT coalesce(sum(seen), 0) + 0.5 * (count(*) + 1) FROM counts)
  )) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
