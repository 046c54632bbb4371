SELECT regexp_replace(lower(regexp_replace(question, '^<ws>+|<ws>+$', '', 'g')), '<ws>+', ' ', 'g')
         AS question,
       count(*) AS n_asked, count(response_text) AS n_answered,
       min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM assistant_responses GROUP BY 1
