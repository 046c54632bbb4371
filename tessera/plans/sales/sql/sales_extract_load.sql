SELECT 'Region' AS table_name, count(*) AS row_count FROM s_region
UNION ALL SELECT 'Country', count(*) FROM s_country
UNION ALL SELECT 'Customer', count(*) FROM s_customer
UNION ALL SELECT 'ProductCategory', count(*) FROM s_category
UNION ALL SELECT 'Product', count(*) FROM s_product
UNION ALL SELECT 'OrderDetail', count(*) FROM s_order
UNION ALL SELECT 'Quarantine', count(*) FROM s_quarantine
