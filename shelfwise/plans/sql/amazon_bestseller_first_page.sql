-- First fifty best-seller ids of each category URL as stored.
WITH cur AS (
    SELECT url, html FROM (
        SELECT url, html, row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, capture_id DESC) AS rn
        FROM page_captures WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
    ) WHERE rn = 1
),
pages AS (
    SELECT b.category_id, b.category_name, regexp_extract_all(c.html, 'data-asin="([A-Z0-9]{10})"', 1)[1:50] AS ids
    FROM bestseller_categories b JOIN cur c ON c.url = b.url
),
rows AS (
    SELECT category_id, category_name, unnest(ids) AS product_id, unnest(range(0, len(ids))) AS pos FROM pages
)
SELECT category_id, category_name, pos::INTEGER AS pos, product_id, 'https://www.amazon.com/dp/' || product_id AS product_url
FROM rows
