-- Fields and JSON types of successful API responses with their first and last day.
WITH ok AS (
  SELECT row_number() OVER () AS response, endpoint, ingest_date, CASE WHEN json_valid(body) THEN body END AS body
  FROM api_responses WHERE status = 200
), found AS (
  SELECT DISTINCT response, endpoint, ingest_date,
         replace(regexp_replace(substr(t.fullkey, 3), '\[\d+\]', '[]', 'g'), '"', '') AS field,
         CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                     WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type
  FROM ok, json_tree(ok.body) t
  WHERE json_type(ok.body) = 'OBJECT' AND t.fullkey <> '$'
)
SELECT endpoint, field, json_type, min(ingest_date) AS first_day, max(ingest_date) AS last_day, count(*) AS responses
FROM found GROUP BY endpoint, field, json_type
