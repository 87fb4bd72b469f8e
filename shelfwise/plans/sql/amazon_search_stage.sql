-- Ordered non-advert search hits of each distinct Amazon seed's seven current search pages.
WITH seeds AS (
    SELECT DISTINCT keyword, country FROM search_terms
    WHERE platform = 'amazon' AND keyword IS NOT NULL AND keyword <> '' AND country IS NOT NULL AND country <> ''
),
req AS (
    SELECT keyword, country, unnest(range(1, 8)) AS page_no,
           CASE WHEN country = 'US' THEN 'https://www.amazon.com'
                WHEN country = 'UK' THEN 'https://www.amazon.co.uk'
                ELSE 'https://www.amazon.' || lower(country) END AS site
    FROM seeds
),
cur AS (
    SELECT url, html FROM (
        SELECT url, html, row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, capture_id DESC) AS rn
        FROM page_captures WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
    ) WHERE rn = 1
),
pages AS (
    SELECT r.keyword, r.country, r.page_no, r.site,
           list_filter(regexp_extract_all(c.html, '(?s)<div .*? data-asin="(.*?)".*?>(.*?)</div>', 1), lambda x: x <> '') AS ids
    FROM req r JOIN cur c ON c.url = r.site || '/s?k=' || r.keyword || '&page=' || r.page_no
),
hits AS (
    SELECT keyword, country, page_no, site, unnest(ids) AS product_id, unnest(range(0, len(ids))) AS pos FROM pages
)
SELECT keyword, country, page_no::INTEGER AS page_no, pos::INTEGER AS pos, product_id, site || '/dp/' || product_id AS url
FROM hits
