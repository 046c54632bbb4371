SELECT k.ProductCategory, CAST(year(l.OrderDate) AS INTEGER) AS Year,
       CAST(round(sum(l.amount), 2) AS DOUBLE) AS Revenue
FROM s_lines l JOIN s_category k ON k.ProductCategoryID = l.ProductCategoryID
GROUP BY k.ProductCategoryID, k.ProductCategory, 2
