SELECT CustomerID, min(OrderDate) AS FirstOrderDate, max(OrderDate) AS LastOrderDate,
       count(*) AS n_lines, count(DISTINCT OrderDate) AS n_order_days
FROM s_order GROUP BY CustomerID
