, s_pp AS (
  SELECT product, CAST(price AS DECIMAL(18,4)) AS price, src_file, line_no, i
  FROM s_prod_items
)
SELECT product AS ProductName, count(DISTINCT price) AS n_prices, min(price) AS MinPrice,
       max(price) AS MaxPrice,
       (SELECT q.price FROM s_pp q WHERE q.product = s_pp.product
        ORDER BY q.src_file, q.line_no, q.i LIMIT 1) AS ChosenPrice
FROM s_pp GROUP BY product HAVING count(DISTINCT price) > 1
