SELECT g.gender_desc AS gender, r.race_desc AS race, l.language_desc AS language,
       count(*) AS n_patients
FROM c_patients p
LEFT JOIN c_genders g ON g.gender_id = p.patient_gender
LEFT JOIN c_races r ON r.race_id = p.patient_race
LEFT JOIN c_languages l ON l.language_id = p.patient_language
GROUP BY 1, 2, 3
