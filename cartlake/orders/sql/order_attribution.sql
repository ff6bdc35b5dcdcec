WITH $lake,
dated AS (SELECT * FROM lake_events WHERE visitorid IS NOT NULL AND ts IS NOT NULL),
orders AS (
  SELECT visitorid, transactionid, min(epoch(ts)) AS ordered, list(itemid) AS bought
  FROM dated WHERE event = 'transaction' AND transactionid IS NOT NULL
  GROUP BY ALL
),
views AS (
  SELECT DISTINCT visitorid, epoch(ts) AS viewed, itemid
  FROM dated WHERE event = 'view' AND itemid IS NOT NULL
),
touches AS (
  SELECT
    o.*, itemid,
    row_number() OVER (PARTITION BY o.visitorid, transactionid ORDER BY viewed, itemid) AS place,
    count(*) OVER (PARTITION BY o.visitorid, transactionid) AS places
  FROM orders o
  LEFT JOIN views v ON v.visitorid = o.visitorid AND ordered - viewed BETWEEN 0 AND 604800
)
SELECT
  itemid,
  count(*) FILTER (place = 1) AS first_touch,
  count(*) FILTER (place = places) AS last_touch,
  sum(1 / places) AS shared_credit,
  count(DISTINCT (visitorid, transactionid)) FILTER (NOT list_contains(bought, itemid)) AS assists
FROM touches
GROUP BY itemid
