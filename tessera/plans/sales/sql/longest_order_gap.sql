, s_gaps AS (
  SELECT CustomerID, OrderDate,
         lag(OrderDate) OVER (PARTITION BY CustomerID ORDER BY OrderDate, OrderID) AS prev
  FROM s_order
), s_best AS (
  SELECT DISTINCT ON (CustomerID) CustomerID, OrderDate, prev,
         CAST(date_diff('day', prev, OrderDate) AS DOUBLE) AS gap
  FROM s_gaps
  ORDER BY CustomerID, date_diff('day', prev, OrderDate) DESC NULLS LAST, OrderDate
)
SELECT b.CustomerID, c.FirstName, c.LastName, k.Country, b.OrderDate,
       b.prev AS PreviousOrderDate, b.gap AS MaxDaysWithoutOrder
FROM s_best b JOIN s_customer c ON c.CustomerID = b.CustomerID
JOIN s_country k ON k.CountryID = c.CountryID
ORDER BY MaxDaysWithoutOrder DESC NULLS LAST
