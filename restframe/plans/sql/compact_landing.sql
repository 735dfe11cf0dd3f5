-- The best copy of each landed page.
WITH marked AS (
    SELECT *, coalesce(json_type(try_cast(value AS JSON), '$.data') = 'ARRAY', false) AS readable
    FROM landed_pages
)
SELECT chain_id, run_date, page_index, landing_id, fetched_at, readable,
       count(DISTINCT landing_id) OVER page AS n_fetches,
       value
FROM marked
WINDOW page AS (PARTITION BY chain_id, run_date, page_index)
QUALIFY row_number() OVER (page ORDER BY readable DESC, fetched_at DESC, landing_id DESC) = 1
