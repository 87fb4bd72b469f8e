-- Every distinct capture with its usability and the first reason it is unusable.
WITH distinct_captures AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY capture_id ORDER BY url) AS rn FROM page_captures
    ) WHERE rn = 1
),
checked AS (
    SELECT capture_id, url,
           nullif(lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1)), '') AS host,
           captured_at,
           CASE
               WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
               WHEN html IS NULL THEN 'no_html'
               WHEN html = '' THEN 'empty'
               WHEN contains(html, 'validateCaptcha') THEN 'robot_check'
               WHEN NOT regexp_matches(html, '(?i)</html>[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') THEN 'truncated'
           END AS reason
    FROM distinct_captures
)
SELECT capture_id, url, host, captured_at, reason IS NULL AS usable, reason FROM checked
