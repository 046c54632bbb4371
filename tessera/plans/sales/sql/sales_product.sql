SELECT ProductID, ProductName, ProductUnitPrice, ProductCategoryID FROM s_product
