-- One search page request per kept eMAG seed (stripped keyword, smallest id), flagged when a usable capture exists.
WITH cleaned AS (
    SELECT term_id, regexp_replace(keyword, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS keyword, country
    FROM search_terms
    WHERE platform = 'emag'
),
ok AS (
    SELECT min(term_id) AS term_id, keyword FROM cleaned
    WHERE keyword IS NOT NULL AND keyword <> ''
    GROUP BY keyword, country
),
captured AS (
    SELECT DISTINCT url FROM page_captures WHERE http_status = 200 AND html IS NOT NULL AND html <> ''
)
SELECT o.term_id, o.keyword, 1 AS page_no,
       'https://www.emag.ro/search/' || o.keyword || '/p1' AS url,
       c.url IS NOT NULL AS captured
FROM ok o LEFT JOIN captured c ON c.url = 'https://www.emag.ro/search/' || o.keyword || '/p1'
