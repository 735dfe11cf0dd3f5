-- Each host's requests per day, by kind of status.
SELECT host,
       CAST(sent_at AS DATE) AS day,
       count(*) AS n_requests,
       count(*) FILTER (status BETWEEN 200 AND 299) AS n_ok,
       count(*) FILTER (status = 429) AS n_throttled,
       count(*) FILTER (status BETWEEN 500 AND 599) AS n_server_error,
       count(*) FILTER (status IS NULL) AS n_no_status,
       n_requests - n_ok - n_throttled - n_server_error - n_no_status AS n_other,
       count(*) FILTER (attempt > 1) AS n_repeats,
       CAST(coalesce(sum(octet_length(body)), 0) AS BIGINT) AS body_bytes,
       n_ok / n_requests AS ok_share,
       avg(CAST(connect_ms AS BIGINT) + read_ms) AS mean_ms
FROM responses
GROUP BY host, day
