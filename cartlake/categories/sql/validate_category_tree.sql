WITH $ancestors,
listed AS (SELECT * FROM raw_cats WHERE categoryid IS NOT NULL)
SELECT categoryid, 'null_id' AS problem FROM raw_cats WHERE categoryid IS NULL
UNION
SELECT categoryid, 'repeated' FROM listed GROUP BY categoryid HAVING count(*) > 1
UNION
SELECT categoryid, 'several_parents' FROM (SELECT DISTINCT * FROM listed)
GROUP BY categoryid HAVING count(*) > 1
UNION
SELECT categoryid, 'unknown_parent' FROM listed
WHERE parentid NOT IN (SELECT categoryid FROM listed)
UNION
SELECT a.categoryid, 'cycle'
FROM ancestors a JOIN listed l ON l.categoryid = a.ancestorid AND l.parentid = a.categoryid
UNION
SELECT categoryid, 'no_root' FROM listed
WHERE categoryid NOT IN (
  SELECT a.categoryid FROM ancestors a JOIN listed l ON l.categoryid = a.ancestorid
  WHERE l.parentid IS NULL
)
