-- uses: raw_labels
-- DuckDB's levenshtein counts bytes, so each pair's characters beyond ASCII become spare capitals first.
WITH known AS (
    SELECT field_name, lower(rtrim(to_label, ' ')) AS word FROM label_mappings WHERE to_label IS NOT NULL
    UNION SELECT 'item', lower(rtrim(item, ' ')) FROM menu_prices WHERE item IS NOT NULL
), covered AS (
    SELECT * FROM known UNION SELECT field_name, lower(rtrim(from_label, ' ')) FROM label_mappings WHERE to_label IS NOT NULL
), pairs AS (
    SELECT r.*, known.word,
        array_to_string(list_distinct(regexp_extract_all(label || known.word, '[^\x00-\x7F]')), '') AS wide,
        levenshtein(translate(label, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), translate(known.word, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS edits
    FROM raw_labels AS r
    ANTI JOIN covered ON covered.field_name = r.field_name AND covered.word = label
    LEFT JOIN known ON known.field_name = r.field_name
    WHERE label <> ''
)
SELECT field_name, label, orders, first(word ORDER BY edits, word) FILTER (edits <= 2) AS suggestion,
    (min(edits) FILTER (edits <= 2))::INTEGER AS distance
FROM pairs GROUP BY 1, 2, 3
