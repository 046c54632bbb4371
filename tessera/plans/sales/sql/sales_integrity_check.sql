SELECT 'Region' AS table_name, 'not_null' AS check_name,
       count(*) FILTER (WHERE RegionID IS NULL OR Region IS NULL) AS violations FROM s_region
UNION ALL SELECT 'Region', 'primary_key', count(*) - count(DISTINCT RegionID) FROM s_region
UNION ALL SELECT 'Country', 'not_null', count(*) FILTER (WHERE CountryID IS NULL OR Country IS NULL OR RegionID IS NULL) FROM s_country
UNION ALL SELECT 'Country', 'primary_key', count(*) - count(DISTINCT CountryID) FROM s_country
UNION ALL SELECT 'Customer', 'not_null', count(*) FILTER (WHERE CustomerID IS NULL OR FirstName IS NULL OR LastName IS NULL OR Address IS NULL OR City IS NULL OR CountryID IS NULL) FROM s_customer
UNION ALL SELECT 'Customer', 'primary_key', count(*) - count(DISTINCT CustomerID) FROM s_customer
UNION ALL SELECT 'ProductCategory', 'not_null', count(*) FILTER (WHERE ProductCategoryID IS NULL OR ProductCategory IS NULL OR ProductCategoryDescription IS NULL) FROM s_category
UNION ALL SELECT 'ProductCategory', 'primary_key', count(*) - count(DISTINCT ProductCategoryID) FROM s_category
UNION ALL SELECT 'Product', 'not_null', count(*) FILTER (WHERE ProductID IS NULL OR ProductName IS NULL OR ProductUnitPrice IS NULL OR ProductCategoryID IS NULL) FROM s_product
UNION ALL SELECT 'Product', 'primary_key', count(*) - count(DISTINCT ProductID) FROM s_product
UNION ALL SELECT 'OrderDetail', 'not_null', count(*) FILTER (WHERE OrderID IS NULL OR CustomerID IS NULL OR ProductID IS NULL OR OrderDate IS NULL OR QuantityOrdered IS NULL) FROM s_order
UNION ALL SELECT 'OrderDetail', 'primary_key', count(*) - count(DISTINCT OrderID) FROM s_order
UNION ALL SELECT 'Country', 'fk_RegionID', count(*) FILTER (WHERE RegionID IS NOT NULL AND RegionID NOT IN (SELECT RegionID FROM s_region)) FROM s_country
UNION ALL SELECT 'Customer', 'fk_CountryID', count(*) FILTER (WHERE CountryID IS NOT NULL AND CountryID NOT IN (SELECT CountryID FROM s_country)) FROM s_customer
UNION ALL SELECT 'Product', 'fk_ProductCategoryID', count(*) FILTER (WHERE ProductCategoryID IS NOT NULL AND ProductCategoryID NOT IN (SELECT ProductCategoryID FROM s_category)) FROM s_product
UNION ALL SELECT 'OrderDetail', 'fk_CustomerID', count(*) FILTER (WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM s_customer)) FROM s_order
UNION ALL SELECT 'OrderDetail', 'fk_ProductID', count(*) FILTER (WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM s_product)) FROM s_order
