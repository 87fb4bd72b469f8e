-- Product pages whose latest usable capture is older than 30 days before now, or that have none.
WITH products AS (
    SELECT url,
           CASE WHEN starts_with(url, 'https://www.amazon.')
                     AND regexp_full_match(url, 'https://www\.amazon\.(?:com|co\.uk|de|fr|it|es)/dp/[^/?#]+') THEN 'amazon'
                WHEN starts_with(url, 'https://allegro.pl/oferta/') THEN 'allegro'
                WHEN starts_with(url, 'https://www.emag.ro/') AND contains(url, '/pd/') THEN 'emag'
           END AS platform,
           CASE WHEN http_status = 200 AND html IS NOT NULL AND html <> '' THEN captured_at END AS usable_at
    FROM page_captures
)
SELECT platform, url, max(usable_at) AS last_usable
FROM products
WHERE platform IS NOT NULL
GROUP BY platform, url
HAVING max(usable_at) IS NULL OR max(usable_at) < now() - INTERVAL 30 DAY
