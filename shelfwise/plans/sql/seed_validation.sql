-- Each seed with its cleaned keyword, Amazon site and status.
WITH cleaned AS (
    SELECT term_id, platform, country,
           CASE WHEN platform IN ('allegro', 'emag')
                THEN regexp_replace(keyword, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')
                ELSE keyword END AS clean_keyword
    FROM search_terms
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY platform, clean_keyword, country ORDER BY term_id) AS rn FROM cleaned
)
SELECT term_id, platform, clean_keyword, country,
       CASE WHEN platform = 'amazon' AND country IS NOT NULL AND country <> '' THEN
            CASE WHEN country = 'US' THEN 'https://www.amazon.com'
                 WHEN country = 'UK' THEN 'https://www.amazon.co.uk'
                 ELSE 'https://www.amazon.' || lower(country) END
       END AS site,
       CASE WHEN clean_keyword IS NULL OR clean_keyword = '' THEN 'no_keyword'
            WHEN platform = 'amazon' AND (country IS NULL OR country = '') THEN 'no_country'
            WHEN rn > 1 THEN 'repeat'
            ELSE 'ok' END AS status
FROM ranked
