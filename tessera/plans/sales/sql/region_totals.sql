SELECT r.Region, CAST(round(sum(l.amount), 2) AS DOUBLE) AS Total
FROM s_lines l JOIN s_customer c ON c.CustomerID = l.CustomerID
JOIN s_country k ON k.CountryID = c.CountryID
JOIN s_region r ON r.RegionID = k.RegionID
GROUP BY r.RegionID, r.Region
ORDER BY Total DESC
