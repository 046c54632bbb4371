SELECT response_id,
       regexp_replace(
         regexp_replace(response_text, '(?m)^```(?i:sql)<ws>*|<ws>*```$', '', 'g'),
         '^<ws>+|<ws>+$', '', 'g') AS sql
FROM assistant_responses
