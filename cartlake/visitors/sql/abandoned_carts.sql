WITH $lake
SELECT c.visitorid, c.itemid, c.ts AS carted_at, min(p.ts) AS next_purchase_at
FROM lake_events c
LEFT JOIN (SELECT * FROM lake_events WHERE event = 'transaction') p
  ON p.visitorid = c.visitorid AND p.itemid = c.itemid AND p.ts >= c.ts
WHERE c.event = 'addtocart'
  AND c.visitorid IS NOT NULL AND c.itemid IS NOT NULL AND c.ts IS NOT NULL
GROUP BY c.visitorid, c.itemid, c.ts
HAVING min(p.ts) IS NULL OR epoch(min(p.ts)) - epoch(c.ts) > 86400
