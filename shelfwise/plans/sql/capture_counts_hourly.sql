-- Distinct captures and usable ones per host and UTC hour of capture.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY url) AS rn FROM page_captures
    ) WHERE rn = 1
)
SELECT nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), '') AS host,
       date_trunc('hour', captured_at) AS window_start,
       count(*) AS captures,
       count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL AND html <> '') AS usable
FROM d
GROUP BY 1, 2
