, s_cty AS (
  SELECT r.Region, k.Country, sum(l.amount) AS raw
  FROM s_lines l JOIN s_customer c ON c.CustomerID = l.CustomerID
  JOIN s_country k ON k.CountryID = c.CountryID
  JOIN s_region r ON r.RegionID = k.RegionID
  GROUP BY r.Region, k.Country
)
SELECT Region, Country, CAST(round(raw, 0) AS DOUBLE) AS CountryTotal,
       CAST(row_number() OVER (PARTITION BY Region ORDER BY raw DESC, Country) AS INTEGER)
         AS TotalRank
FROM s_cty ORDER BY Region, TotalRank
