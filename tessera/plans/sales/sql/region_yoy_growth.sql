, s_ry AS (
  SELECT r.Region, CAST(year(l.OrderDate) AS INTEGER) AS Year,
         CAST(round(sum(l.amount), 2) AS DOUBLE) AS Total
  FROM s_lines l JOIN s_customer c ON c.CustomerID = l.CustomerID
  JOIN s_country k ON k.CountryID = c.CountryID
  JOIN s_region r ON r.RegionID = k.RegionID
  GROUP BY 1, 2
)
SELECT a.Region, a.Year, a.Total, b.Total AS PrevTotal,
       CASE WHEN b.Total IS NULL OR b.Total = 0 THEN NULL ELSE a.Total / b.Total - 1 END AS Growth
FROM s_ry a LEFT JOIN s_ry b ON b.Region = a.Region AND b.Year = a.Year - 1
