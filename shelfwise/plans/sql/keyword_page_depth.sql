-- Captured search pages, pages with hits, deepest page with hits and hits per Amazon seed.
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
    SELECT r.keyword, r.country, r.page_no, c.url AS cur_url,
           len(list_filter(regexp_extract_all(c.html, '(?s)<div .*? data-asin="(.*?)".*?>(.*?)</div>', 1), lambda x: x <> '')) AS n_hits
    FROM req r LEFT JOIN cur c ON c.url = r.site || '/s?k=' || r.keyword || '&page=' || r.page_no
)
SELECT keyword, country,
       count(cur_url)::INTEGER AS pages_captured,
       count(*) FILTER (WHERE n_hits > 0)::INTEGER AS pages_with_hits,
       max(page_no) FILTER (WHERE n_hits > 0)::INTEGER AS last_page_with_hits,
       coalesce(sum(n_hits), 0)::BIGINT AS hits
FROM pages GROUP BY keyword, country
