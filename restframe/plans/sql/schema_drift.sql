-- The fields and JSON types of each host's records, and when they were seen.
WITH landed AS (
    SELECT DISTINCT landing_id, host, run_date, try_cast(value AS JSON) AS page FROM landed_pages
), objects AS (
    SELECT *
    FROM (SELECT host, run_date, unnest(json_extract(page, '$.data[*]')) AS record FROM landed)
    WHERE json_type(record) = 'OBJECT'
), totals AS (
    SELECT host, count(*) AS n_objects, min(run_date) AS first_day FROM objects GROUP BY host
), members AS (
    SELECT host, run_date,
           unnest(json_keys(record)) AS field,
           unnest(json_type(record, '$.*')) AS kind
    FROM objects
), typed AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                   WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(kind) END AS json_type
    FROM members
)
SELECT host, field, json_type,
       count(*) AS n_records,
       count(*) / n_objects AS share,
       min(run_date) AS first_seen,
       max(run_date) AS last_seen,
       min(run_date) > first_day AS is_new,
       count(*) FILTER (json_type <> 'null') OVER (PARTITION BY host, field) > 1 AS conflicting
FROM typed JOIN totals USING (host)
GROUP BY host, field, json_type, n_objects, first_day
