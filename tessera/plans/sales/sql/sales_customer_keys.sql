SELECT Name, CustomerID FROM s_keys
