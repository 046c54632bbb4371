-- The six sales tables built from order_extract, as DuckDB common table
-- expressions (s_region, s_country, s_customer, s_keys, s_category,
-- s_product, s_order) plus s_quarantine and s_lines (order lines with their
-- exact decimal amount).  <ws> stands for the white-space class.
WITH s_parsed AS (
  SELECT src_file, line_no,
         regexp_replace(cust_name, '^<ws>+', '') AS name,
         address, city, country, region,
         string_split(product_names, ';') AS names,
         string_split(product_categories, ';') AS cats,
         string_split(category_descriptions, ';') AS descs,
         string_split(unit_prices, ';') AS prices,
         string_split(quantities, ';') AS qtys,
         string_split(regexp_replace(order_dates, '<ws>+$', ''), ';') AS dates,
         (cust_name IS NULL OR address IS NULL OR city IS NULL OR country IS NULL
          OR region IS NULL OR product_names IS NULL OR product_categories IS NULL
          OR category_descriptions IS NULL OR unit_prices IS NULL OR quantities IS NULL
          OR order_dates IS NULL) AS missing
  FROM order_extract
), s_checked AS (
  SELECT *,
    CASE
      WHEN missing THEN 'missing_field'
      WHEN strpos(name, ' ') = 0 THEN 'name_without_space'
      WHEN len(list_filter(prices[1:least(len(names), len(prices), len(cats))],
               lambda p: NOT regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?'))) > 0
        THEN 'bad_price'
      WHEN len(list_filter(qtys[1:least(len(names), len(qtys), len(dates))],
               lambda q: NOT regexp_full_match(regexp_replace(q, '^<ws>+|<ws>+$', '', 'g'),
                                               '[+-]?[0-9]+'))) > 0
        THEN 'bad_quantity'
      WHEN len(list_filter(dates[1:least(len(names), len(qtys), len(dates))],
               lambda d: NOT (regexp_full_match(d, '[0-9]{8}')
                              AND try_strptime(d, '%Y%m%d') IS NOT NULL
                              AND substr(d, 1, 4) <> '0000'))) > 0
        THEN 'bad_date'
    END AS reason
  FROM s_parsed
), s_quarantine AS (
  SELECT src_file, line_no, reason FROM s_checked WHERE reason IS NOT NULL
), s_valid AS (
  SELECT * FROM s_checked WHERE reason IS NULL
), s_region AS (
  SELECT CAST(row_number() OVER (ORDER BY region) AS BIGINT) AS RegionID, region AS Region
  FROM (SELECT DISTINCT region FROM s_valid)
), s_country AS (
  SELECT CAST(row_number() OVER (ORDER BY c.country) AS BIGINT) AS CountryID,
         c.country AS Country, r.RegionID
  FROM (SELECT DISTINCT ON (country) country, region FROM s_valid
        ORDER BY country, src_file DESC, line_no DESC) c
  JOIN s_region r ON r.Region = c.region
), s_cat_items AS (
  SELECT src_file, line_no, i, cats[i] AS category, descs[i] AS description
  FROM (SELECT *, unnest(range(1, least(len(cats), len(descs)) + 1)) AS i FROM s_valid)
), s_category AS (
  SELECT CAST(row_number() OVER (ORDER BY category) AS BIGINT) AS ProductCategoryID,
         category AS ProductCategory, description AS ProductCategoryDescription
  FROM (SELECT DISTINCT ON (category) category, description FROM s_cat_items
        ORDER BY category, src_file, line_no, i)
), s_prod_items AS (
  SELECT src_file, line_no, i, names[i] AS product, prices[i] AS price, cats[i] AS category
  FROM (SELECT *, unnest(range(1, least(len(names), len(prices), len(cats)) + 1)) AS i
        FROM s_valid)
), s_product AS (
  SELECT CAST(row_number() OVER (ORDER BY p.product) AS BIGINT) AS ProductID,
         p.product AS ProductName, CAST(p.price AS DECIMAL(18,4)) AS ProductUnitPrice,
         k.ProductCategoryID
  FROM (SELECT DISTINCT ON (product) product, price, category FROM s_prod_items
        ORDER BY product, src_file, line_no, i) p
  LEFT JOIN s_category k ON k.ProductCategory = p.category
), s_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY FirstName, LastName, src_file, line_no) AS BIGINT)
           AS CustomerID,
         FirstName, LastName, Address, City, k.CountryID
  FROM (SELECT src_file, line_no, country,
               substr(name, 1, strpos(name, ' ') - 1) AS FirstName,
               substr(name, strpos(name, ' ') + 1) AS LastName,
               address AS Address, city AS City
        FROM s_valid) v
  LEFT JOIN s_country k ON k.Country = v.country
), s_keys AS (
  SELECT FirstName || ' ' || LastName AS Name, max(CustomerID) AS CustomerID
  FROM s_customer GROUP BY 1
), s_order_items AS (
  SELECT src_file, line_no, i, name, names[i] AS product, qtys[i] AS qty, dates[i] AS odate
  FROM (SELECT *, unnest(range(1, least(len(names), len(qtys), len(dates)) + 1)) AS i
        FROM s_valid)
), s_order AS (
  SELECT CAST(row_number() OVER (ORDER BY o.src_file, o.line_no, o.i) AS BIGINT) AS OrderID,
         k.CustomerID, p.ProductID,
         CAST(strptime(o.odate, '%Y%m%d') AS DATE) AS OrderDate,
         CAST(regexp_replace(o.qty, '^<ws>+|<ws>+$', '', 'g') AS BIGINT) AS QuantityOrdered
  FROM s_order_items o
  LEFT JOIN s_keys k ON k.Name = o.name
  LEFT JOIN s_product p ON p.ProductName = o.product
), s_lines AS (
  SELECT o.*, p.ProductUnitPrice, p.ProductCategoryID,
         CAST(p.ProductUnitPrice AS DECIMAL(38,4)) * CAST(o.QuantityOrdered AS DECIMAL(38,0))
           AS amount
  FROM s_order o JOIN s_product p ON p.ProductID = o.ProductID
)
