-- Ordered hits of every current Amazon search page.
WITH cur AS (
    SELECT url, html FROM (
        SELECT url, html, row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, capture_id DESC) AS rn
        FROM page_captures
        WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
          AND regexp_matches(url, '^https://www\.amazon\.[a-z]+(?:\.[a-z]+)?/s\?k=(.*)&page=([0-9]+)$')
    ) WHERE rn = 1
),
pages AS (
    SELECT regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)', 1) AS site,
           regexp_extract(url, '^https://www\.amazon\.[a-z]+(?:\.[a-z]+)?/s\?k=(.*)&page=([0-9]+)$', 1) AS keyword,
           TRY_CAST(regexp_extract(url, '^https://www\.amazon\.[a-z]+(?:\.[a-z]+)?/s\?k=(.*)&page=([0-9]+)$', 2) AS INTEGER) AS page_no,
           list_filter(regexp_extract_all(html, '(?s)<div .*? data-asin="(.*?)".*?>(.*?)</div>', 1), lambda x: x <> '') AS ids
    FROM cur
),
hits AS (
    SELECT site, keyword, page_no, unnest(ids) AS product_id, unnest(range(0, len(ids))) AS pos FROM pages
)
SELECT site, keyword, page_no, pos::INTEGER AS pos, product_id, site || '/dp/' || product_id AS url FROM hits
