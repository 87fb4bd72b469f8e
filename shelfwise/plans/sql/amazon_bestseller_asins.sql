-- First fifty best-seller ids of pages 1 and 2 of each category.
WITH req AS (
    SELECT category_id, category_name, unnest(range(1, 3)) AS page_no, url FROM bestseller_categories
),
cur AS (
    SELECT url, html FROM (
        SELECT url, html, row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, capture_id DESC) AS rn
        FROM page_captures WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
    ) WHERE rn = 1
),
pages AS (
    SELECT r.category_id, r.category_name, r.page_no,
           regexp_extract_all(c.html, 'data-asin="([A-Z0-9]{10})"', 1)[1:50] AS ids
    FROM req r JOIN cur c ON c.url = r.url || '/ref=zg_bs_pg_' || r.page_no || '?_encoding=UTF8&pg=' || r.page_no
),
rows AS (
    SELECT category_id, category_name, page_no, unnest(ids) AS product_id, unnest(range(0, len(ids))) AS pos FROM pages
)
SELECT category_id, category_name, page_no::INTEGER AS page_no, pos::INTEGER AS pos, product_id,
       'https://www.amazon.com/dp/' || product_id AS product_url
FROM rows
