, b AS (SELECT DISTINCT CustomerID, ProductID FROM s_lines),
n AS (SELECT ProductID, count(*) AS buyers FROM b GROUP BY 1),
c AS (
  SELECT x.ProductID, y.ProductID AS OtherID, count(*) AS n_customers
  FROM b x JOIN b y ON x.CustomerID = y.CustomerID AND x.ProductID <> y.ProductID GROUP BY 1, 2
), r AS (
  SELECT p.ProductName, o.ProductName AS OtherProductName, n_customers, n_customers / buyers AS share,
         CAST(row_number() OVER (PARTITION BY c.ProductID ORDER BY n_customers DESC, o.ProductName) AS INTEGER) AS OtherRank
  FROM c JOIN n USING (ProductID) JOIN s_product p USING (ProductID) JOIN s_product o ON o.ProductID = c.OtherID
)
SELECT ProductName, OtherRank, OtherProductName, n_customers, share FROM r WHERE OtherRank <= 5
