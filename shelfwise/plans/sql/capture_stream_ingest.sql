-- Every distinct capture once, without its page, with its host and usability.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY url) AS rn FROM page_captures
    ) WHERE rn = 1
)
SELECT capture_id, url,
       nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), '') AS host,
       captured_at, ingested_at, http_status,
       coalesce(http_status = 200 AND html IS NOT NULL AND html <> '', false) AS usable
FROM d
