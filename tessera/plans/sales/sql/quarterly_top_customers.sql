, s_q AS (
  SELECT 'Q' || CAST(quarter(OrderDate) AS VARCHAR) AS Quarter,
         CAST(year(OrderDate) AS INTEGER) AS Year, CustomerID,
         CAST(round(sum(amount), 0) AS DOUBLE) AS Total
  FROM s_lines GROUP BY 1, 2, 3
), s_r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY Year, Quarter
                                    ORDER BY Total DESC, CustomerID) AS INTEGER) AS CustomerRank
  FROM s_q
)
SELECT Quarter, Year, CustomerID, Total, CustomerRank FROM s_r WHERE CustomerRank <= 5
ORDER BY Year, Quarter, CustomerRank
