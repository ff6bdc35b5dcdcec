WITH $ancestors
SELECT * FROM ancestors
