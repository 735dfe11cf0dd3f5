-- Each request's start time under its host's rate limit.
WITH hosted AS (
    SELECT chain_id, regexp_extract(url, '://([^/]*)', 1) AS host FROM start_requests
)
SELECT chain_id,
       host,
       row_number() OVER (PARTITION BY host ORDER BY chain_id) - 1 AS slot,
       CAST(coalesce(greatest(if(min_interval_ms > 0, min_interval_ms, NULL),
                              if(quota_per_minute > 0, ceil(60000 / quota_per_minute), NULL)),
                     1001) AS BIGINT) AS interval_ms,
       slot * interval_ms AS start_ms
FROM hosted LEFT JOIN api_hosts USING (host)
WHERE host <> ''
