-- Each distinct content of each feed page.
SELECT DISTINCT feed_id, page_no,
       sha256(value) AS value_sha256,
       CAST(if(json_type(page, '$.data') = 'ARRAY', json_array_length(page, '$.data'), NULL)
            AS INTEGER) AS n_records
FROM (SELECT *, try_cast(value AS JSON) AS page FROM feed_pages)
