-- Each host's busiest sliding minute, and the requests that broke its published limits.
WITH timeline AS (
    SELECT host,
           status,
           count(*) OVER (PARTITION BY host ORDER BY epoch_us(sent_at)
                          RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS per_minute,
           epoch_us(sent_at) - lag(epoch_us(sent_at))
               OVER (PARTITION BY host ORDER BY sent_at, response_id) AS gap_us
    FROM responses
)
SELECT host,
       count(*) AS n_requests,
       max(per_minute) AS peak_per_minute,
       if(quota_per_minute IS NULL, NULL,
          count(*) FILTER (per_minute > quota_per_minute)) AS n_over_quota,
       if(min_interval_ms IS NULL, NULL,
          count(*) FILTER (gap_us < CAST(min_interval_ms AS BIGINT) * 1000)) AS n_too_soon,
       count(*) FILTER (status = 429) AS n_throttled
FROM timeline LEFT JOIN api_hosts USING (host)
GROUP BY host, quota_per_minute, min_interval_ms
