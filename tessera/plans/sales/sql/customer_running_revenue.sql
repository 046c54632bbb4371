SELECT OrderID, CustomerID, OrderDate,
       CAST(round(sum(amount) OVER (PARTITION BY CustomerID ORDER BY OrderDate, OrderID
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2)
            AS DOUBLE) AS RunningTotal
FROM s_lines
