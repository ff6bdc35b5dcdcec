WITH $lake, $visits
SELECT * FROM visits
