SELECT c.src_file, count(*) AS n_lines, count(c.reason) AS n_invalid,
       CAST(coalesce(sum(i.n), 0) AS BIGINT) AS n_order_items,
       min(i.lo) AS first_order_date, max(i.hi) AS last_order_date
FROM s_checked c
LEFT JOIN (SELECT src_file, line_no, count(*) AS n,
                  min(CAST(strptime(odate, '%Y%m%d') AS DATE)) AS lo,
                  max(CAST(strptime(odate, '%Y%m%d') AS DATE)) AS hi
           FROM s_order_items GROUP BY 1, 2) i
  ON i.src_file = c.src_file AND i.line_no = c.line_no
GROUP BY c.src_file
