-- Advert slots, organic hits and repeats per current Amazon search page.
WITH cur AS (
    SELECT url, html FROM (
        SELECT url, html, row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, capture_id DESC) AS rn
        FROM page_captures
        WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
          AND regexp_matches(url, '^https://www\.amazon\.[a-z]+(?:\.[a-z]+)?/s\?k=(.*)&page=([0-9]+)$')
    ) WHERE rn = 1
),
slots AS (
    SELECT url, regexp_extract_all(html, '(?s)<div .*? data-asin="(.*?)".*?>(.*?)</div>', 1) AS s FROM cur
)
SELECT url AS page_url,
       len(list_filter(s, lambda x: x = ''))::INTEGER AS ad_slots,
       len(list_filter(s, lambda x: x <> ''))::INTEGER AS hits,
       (len(list_filter(s, lambda x: x <> '')) - len(list_distinct(list_filter(s, lambda x: x <> ''))))::INTEGER AS repeats,
       len(list_distinct(list_filter(s, lambda x: x <> '')))::INTEGER AS distinct_products
FROM slots
