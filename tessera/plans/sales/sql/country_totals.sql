SELECT k.Country, CAST(round(sum(l.amount), 0) AS DOUBLE) AS Total
FROM s_lines l JOIN s_customer c ON c.CustomerID = l.CustomerID
JOIN s_country k ON k.CountryID = c.CountryID
GROUP BY k.CountryID, k.Country
ORDER BY Total DESC
