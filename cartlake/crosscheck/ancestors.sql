-- Every category with itself and all that it reaches, by walking every path without repeats.
ancestors AS (
  WITH RECURSIVE walk AS (
    SELECT DISTINCT categoryid, categoryid AS ancestorid, [categoryid] AS visited
    FROM raw_cats WHERE categoryid IS NOT NULL
    UNION
    SELECT w.categoryid, c.parentid, list_append(visited, c.parentid)
    FROM walk w JOIN raw_cats c ON c.categoryid = w.ancestorid
    WHERE c.parentid IS NOT NULL AND NOT list_contains(visited, c.parentid)
  )
  SELECT categoryid, ancestorid, CAST(min(len(visited)) - 1 AS INT) AS distance
  FROM walk GROUP BY categoryid, ancestorid
)
