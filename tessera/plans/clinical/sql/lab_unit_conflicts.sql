SELECT LabName AS lab_name, list_sort(list_distinct(list(LabUnits))) AS units,
       min(LabUnits) AS chosen_unit, count(*) AS n_rows
FROM stage_labs
WHERE LabName IS NOT NULL AND LabName <> '' AND LabUnits IS NOT NULL AND LabUnits <> ''
GROUP BY LabName HAVING count(DISTINCT LabUnits) > 1
