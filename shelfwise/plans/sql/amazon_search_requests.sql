-- Seven search page requests per kept Amazon seed, flagged when a usable capture exists.
WITH ok AS (
    SELECT min(term_id) AS term_id, keyword, country FROM search_terms
    WHERE platform = 'amazon' AND keyword IS NOT NULL AND keyword <> '' AND country IS NOT NULL AND country <> ''
    GROUP BY keyword, country
),
req AS (
    SELECT term_id, keyword, country, unnest(range(1, 8)) AS page_no,
           CASE WHEN country = 'US' THEN 'https://www.amazon.com'
                WHEN country = 'UK' THEN 'https://www.amazon.co.uk'
                ELSE 'https://www.amazon.' || lower(country) END AS site
    FROM ok
),
captured AS (
    SELECT DISTINCT url FROM page_captures WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
)
SELECT r.term_id, r.keyword, r.country, r.page_no::INTEGER AS page_no,
       r.site || '/s?k=' || r.keyword || '&page=' || r.page_no AS url,
       c.url IS NOT NULL AS captured
FROM req r LEFT JOIN captured c ON c.url = r.site || '/s?k=' || r.keyword || '&page=' || r.page_no
