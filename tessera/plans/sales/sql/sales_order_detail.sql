SELECT OrderID, CustomerID, ProductID, OrderDate, QuantityOrdered FROM s_order
