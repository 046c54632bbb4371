, s_m AS (
  SELECT month(OrderDate) AS m, sum(round(amount, 0)) AS raw FROM s_lines GROUP BY 1
)
SELECT ['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
        'September', 'October', 'November', 'December'][m] AS Month,
       CAST(raw AS DOUBLE) AS Total,
       CAST(row_number() OVER (ORDER BY raw DESC, m) AS INTEGER) AS TotalRank
FROM s_m ORDER BY TotalRank
