SELECT CAST(round(avg(raw), 2) AS DOUBLE) AS AverageSales
FROM (SELECT CustomerID, sum(amount) AS raw FROM s_lines GROUP BY 1)
