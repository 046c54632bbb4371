SELECT l.lab_test_id, t.lab_name, count(*) AS n_results, count(l.lab_value) AS n_values,
       min(CAST(l.lab_value AS DOUBLE)) AS min_value, max(CAST(l.lab_value AS DOUBLE)) AS max_value,
       avg(CAST(l.lab_value AS DOUBLE)) AS mean_value
FROM c_labs l LEFT JOIN c_lab_tests t ON t.lab_test_id = l.lab_test_id
GROUP BY l.lab_test_id, t.lab_name
