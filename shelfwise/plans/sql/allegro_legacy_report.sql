-- Older enriched Allegro workbooks cleaned into the 11-column report, offers with at least one purchase.
WITH rows AS (
    SELECT sheet_path, row_no, any_value(cells) AS cells
    FROM legacy_sheet_rows
    WHERE ends_with(sheet_path, '.xlsx') AND NOT starts_with(regexp_extract(sheet_path, '[^/]*$'), '~$') AND row_no > 1
    GROUP BY sheet_path, row_no
),
wide AS (
    SELECT sheet_path, row_no, cells[1] AS image_path, cells[2] AS url, cells[3] AS title, cells[4] AS purchase_text,
           cells[5] AS price, cells[6] AS rating, cells[7] AS rating_comments, cells[8] AS shop_name, cells[9] AS is_smart
    FROM rows
    WHERE len(cells) >= 8
),
typed AS (
    SELECT *,
           regexp_extract(regexp_replace(purchase_text, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g'),
                          '^[^\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AS first_token,
           regexp_extract(rating_comments, '(\d+(?:[ \x{A0}\x{202F}]\d{3})*)\s*ocen(?:a|y)?', 1) AS ratings_text,
           regexp_extract(rating_comments, '(\d+(?:[ \x{A0}\x{202F}]\d{3})*)\s*recenz(?:ji|ja|je)', 1) AS reviews_text,
           CASE WHEN shop_name <> '无法获取' THEN shop_name END AS shop
    FROM wide
)
SELECT sheet_path, row_no::INTEGER AS row_no, image_path, url, title,
       CASE WHEN regexp_full_match(first_token, '[0-9]+') THEN first_token::BIGINT ELSE 0 END AS purchase_count,
       CASE WHEN regexp_full_match(price, '\s*[0-9]+(?:[.,][0-9]+)?\s*') THEN replace(trim(price), ',', '.')::DECIMAL(12, 2) END AS price,
       CASE WHEN regexp_full_match(rating, '\s*[0-9]+(?:[.,][0-9]+)?\s*') THEN replace(trim(rating), ',', '.')::DOUBLE END AS rating,
       coalesce(nullif(regexp_replace(ratings_text, '[^0-9]', '', 'g'), '')::BIGINT, 0) AS rating_count,
       coalesce(nullif(regexp_replace(reviews_text, '[^0-9]', '', 'g'), '')::BIGINT, 0) AS review_count,
       shop AS shop_name,
       coalesce(lower(is_smart) = 'true', false) AS is_smart,
       CASE WHEN shop IS NOT NULL THEN 'https://allegro.pl/uzytkownik/' || shop || '/sklep' END AS shop_url
FROM typed
WHERE CASE WHEN regexp_full_match(first_token, '[0-9]+') THEN first_token::BIGINT ELSE 0 END >= 1
