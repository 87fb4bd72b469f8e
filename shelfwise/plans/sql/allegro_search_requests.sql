-- Thirty listing page requests per kept Allegro seed (stripped keyword, smallest id), flagged when a usable capture exists.
WITH cleaned AS (
    SELECT term_id, regexp_replace(keyword, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS keyword, country
    FROM search_terms
    WHERE platform = 'allegro'
),
ok AS (
    SELECT min(term_id) AS term_id, keyword FROM cleaned
    WHERE keyword IS NOT NULL AND keyword <> ''
    GROUP BY keyword, country
),
req AS (
    SELECT term_id, keyword, unnest(range(1, 31)) AS page_no FROM ok
),
captured AS (
    SELECT DISTINCT url FROM page_captures WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
)
SELECT r.term_id, r.keyword, r.page_no::INTEGER AS page_no,
       'https://allegro.pl/listing?string=' || r.keyword || '&p=' || r.page_no AS url,
       c.url IS NOT NULL AS captured
FROM req r LEFT JOIN captured c ON c.url = 'https://allegro.pl/listing?string=' || r.keyword || '&p=' || r.page_no
