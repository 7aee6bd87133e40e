-- In UTF-16 the characters from U+E000 (57344) to U+FFFF (65535) sort after all others.
WITH names AS (
    SELECT type_name, count(*) AS record_count,
           [unicode(letter) FOR letter IN regexp_extract_all(type_name, '(?s).')] AS points
    FROM records
    GROUP BY type_name
)
SELECT type_name,
       (row_number() OVER (
           ORDER BY [(point BETWEEN 57344 AND 65535, point) FOR point IN points]
       ))::INTEGER AS sort_no,
       record_count
FROM names
