count(*) FILTER (WHERE event = 'view') AS views,
count(*) FILTER (WHERE event = 'addtocart') AS added_to_cart,
count(*) FILTER (WHERE event = 'transaction') AS purchased
