, s_busy AS (
  SELECT k.Name, k.CustomerID
  FROM s_keys k JOIN (SELECT CustomerID, count(*) AS n FROM s_order GROUP BY 1) c
    ON c.CustomerID = k.CustomerID
  ORDER BY c.n DESC, k.Name LIMIT 1
)
SELECT c.FirstName || ' ' || c.LastName AS Name, p.ProductName, l.OrderDate,
       CAST(l.ProductUnitPrice AS DOUBLE) AS ProductUnitPrice, l.QuantityOrdered,
       CAST(round(l.amount, 2) AS DOUBLE) AS Total
FROM s_lines l JOIN s_busy b ON b.CustomerID = l.CustomerID
JOIN s_customer c ON c.CustomerID = l.CustomerID
JOIN s_product p ON p.ProductID = l.ProductID
