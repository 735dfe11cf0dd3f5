-- Up to which page each feed is complete.
WITH arrived AS (
    SELECT DISTINCT feed_id, page_no,
           dense_rank() OVER (PARTITION BY feed_id ORDER BY page_no) AS place
    FROM feed_pages
    WHERE page_no >= 1 AND json_type(try_cast(value AS JSON), '$.data') = 'ARRAY'
), feeds AS (
    SELECT feed_id, max(received_at) AS last_received_at FROM feed_pages GROUP BY feed_id
)
SELECT feed_id,
       count(*) FILTER (page_no = place) AS committed_page,
       coalesce(max(page_no), 0) AS highest_page,
       highest_page - count(page_no) AS missing_pages,
       last_received_at
FROM feeds LEFT JOIN arrived USING (feed_id)
GROUP BY feed_id, last_received_at
