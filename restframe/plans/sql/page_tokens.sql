-- Values of each landed page by JSON path, as text.
SELECT landing_id,
       coalesce(page ->> '$.pagination.has_next_page', 'null') AS has_next,
       coalesce(page ->> '$.pagination.total_pages', 'null') AS total_pages,
       CASE json_type(page, '$.data')
           WHEN 'ARRAY' THEN CAST(json_array_length(page, '$.data') AS VARCHAR)
           ELSE 'null'
       END AS n_records,
       coalesce(page ->> '$.data[0].name', 'null') AS first_name,
       coalesce(page ->> '$.data[#-1].code', 'null') AS last_code
FROM (SELECT DISTINCT landing_id, try_cast(value AS JSON) AS page FROM landed_pages)
