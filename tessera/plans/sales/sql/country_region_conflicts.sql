SELECT country AS Country, list_sort(list_distinct(list(region))) AS Regions,
       arg_max(region, src_file || '/' || lpad(CAST(line_no AS VARCHAR), 20, '0'))
         AS ChosenRegion,
       count(*) AS n_lines
FROM s_valid GROUP BY country HAVING count(DISTINCT region) > 1
