SELECT FirstName || ' ' || LastName AS Name, count(*) AS n_customers,
       count(DISTINCT (Address, City)) AS n_addresses, max(CustomerID) AS KeptCustomerID
FROM s_customer GROUP BY 1 HAVING count(*) > 1
