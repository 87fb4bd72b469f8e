-- Daily captures, usable captures, distinct URLs and late arrivals per host.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY url) AS rn FROM page_captures
    ) WHERE rn = 1
)
SELECT nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), '') AS host,
       CAST(timezone('UTC', captured_at) AS DATE) AS day,
       count(*) AS captures,
       count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL AND html <> '') AS usable,
       count(DISTINCT url) AS urls,
       count(*) FILTER (WHERE ingested_at > captured_at + INTERVAL 24 HOURS) AS late
FROM d
GROUP BY 1, 2
