WITH $lake, $valued_orders
SELECT * FROM valued_orders
