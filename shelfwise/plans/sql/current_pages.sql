-- Latest usable capture per URL, with the URL's distinct capture count.
WITH usable AS (
    SELECT url, capture_id, captured_at, html,
           row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, capture_id DESC) AS rn
    FROM page_captures
    WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
),
counts AS (
    SELECT url, count(DISTINCT capture_id) AS capture_count FROM page_captures GROUP BY url
)
SELECT u.url, u.capture_id, u.captured_at, u.html, c.capture_count
FROM usable u JOIN counts c USING (url)
WHERE u.rn = 1
