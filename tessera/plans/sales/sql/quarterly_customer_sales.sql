SELECT 'Q' || CAST(quarter(OrderDate) AS VARCHAR) AS Quarter,
       CAST(year(OrderDate) AS INTEGER) AS Year, CustomerID,
       CAST(round(sum(amount), 0) AS DOUBLE) AS Total
FROM s_lines GROUP BY 1, 2, 3 ORDER BY Year, Quarter, CustomerID
