-- Shape of each legacy workbook: lock file, header, data rows, narrow, blank and repeated rows.
WITH per_row AS (
    SELECT sheet_path, row_no, count(*) AS copies, any_value(cells) AS cells
    FROM legacy_sheet_rows
    GROUP BY sheet_path, row_no
)
SELECT sheet_path,
       starts_with(regexp_extract(sheet_path, '[^/]*$'), '~$') AS lock_file,
       coalesce(bool_or(row_no = 1 AND coalesce(cells = ['image_path', 'url', 'title', 'purchase_text', 'price',
                                                         'rating', 'rating_comments', 'shop_name', 'is_smart'], false)), false) AS header_ok,
       count(*) FILTER (WHERE row_no > 1) AS data_rows,
       count(*) FILTER (WHERE row_no > 1 AND len(cells) < 8) AS narrow_rows,
       count(*) FILTER (WHERE len(list_filter(cells, lambda c: c IS NOT NULL AND c <> '')) = 0) AS blank_rows,
       count(*) FILTER (WHERE copies > 1) AS repeated_rows
FROM per_row
GROUP BY sheet_path
