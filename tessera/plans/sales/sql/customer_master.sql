, m_lines AS (
  SELECT src_file, line_no, regexp_replace(name, '^<ws>+|<ws>+$', '', 'g') AS Name,
         regexp_replace(address, '^<ws>+|<ws>+$', '', 'g') AS Address,
         regexp_replace(city, '^<ws>+|<ws>+$', '', 'g') AS City,
         regexp_replace(country, '^<ws>+|<ws>+$', '', 'g') AS Country
  FROM s_valid
), m_keyed AS (
  SELECT *, [lower(regexp_replace(Name, '<ws>+', ' ', 'g')), lower(regexp_replace(Address, '<ws>+', ' ', 'g')),
             lower(regexp_replace(City, '<ws>+', ' ', 'g')), lower(regexp_replace(Country, '<ws>+', ' ', 'g'))] AS k
  FROM m_lines
), m_first AS (
  SELECT DISTINCT ON (k) k, Name, Address, City, Country FROM m_keyed ORDER BY k, src_file, line_no
), m_orders AS (
  SELECT k, count(*) AS n_order_lines, CAST(min(strptime(odate, '%Y%m%d')) AS DATE) AS FirstOrderDate,
         CAST(max(strptime(odate, '%Y%m%d')) AS DATE) AS LastOrderDate,
         CAST(round(sum(CAST(p.ProductUnitPrice AS DECIMAL(38,4))
                        * CAST(CAST(regexp_replace(qty, '^<ws>+|<ws>+$', '', 'g') AS BIGINT) AS DECIMAL(38,0))), 2) AS DOUBLE) AS Revenue
  FROM s_order_items o JOIN m_keyed USING (src_file, line_no) LEFT JOIN s_product p ON p.ProductName = o.product
  GROUP BY k
)
SELECT f.Name, f.Address, f.City, f.Country, n.n_extract_lines, n_order_lines, FirstOrderDate, LastOrderDate, Revenue
FROM m_first f JOIN m_orders USING (k) JOIN (SELECT k, count(*) AS n_extract_lines FROM m_keyed GROUP BY k) n USING (k)
