SELECT c.FirstName || ' ' || c.LastName AS Name, CAST(round(t.raw, 2) AS DOUBLE) AS Total
FROM (SELECT CustomerID, sum(amount) AS raw FROM s_lines GROUP BY 1) t
JOIN s_customer c ON c.CustomerID = t.CustomerID
ORDER BY Total DESC
