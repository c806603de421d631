-- uses: typed_transactions, cafe_resolve_label_chains, cafe_suggest_mappings
WITH listed AS (
    SELECT lower(rtrim(item, ' ')) AS final_label, min(valid_from) AS listed_from
    FROM menu_prices WHERE price IS NOT NULL GROUP BY 1
), prices AS (
    SELECT final_label, listed_from, unit, count(*) AS n, min(real_day) AS first_day
    FROM typed_transactions
    JOIN cafe_resolve_label_chains ON field_name = 'item' AND label = item_key
    LEFT JOIN listed USING (final_label)
    WHERE final_label NOT IN ('', 'n/a', 'error', 'unknown') AND unit IS NOT NULL AND real_day < coalesce(listed_from, DATE 'infinity')
    GROUP BY ALL
), proposals AS (
    SELECT final_label AS item, listed_from, min(first_day) AS valid_from, first(unit ORDER BY n DESC, unit) AS price,
        sum(n)::BIGINT AS orders, max(n) / sum(n) AS support
    FROM prices GROUP BY 1, 2 HAVING orders >= 3
)
SELECT proposals.*,
    CASE WHEN listed_from IS NOT NULL THEN 'listed_late' WHEN NOT regexp_matches(item, '\p{L}') THEN 'number'
        WHEN len(regexp_extract_all(item, '\S+')) > 5 THEN 'note' WHEN suggestion IS NOT NULL THEN 'typo' ELSE 'unlisted' END AS verdict,
    if(verdict = 'typo', suggestion, NULL) AS resembles
FROM proposals LEFT JOIN cafe_suggest_mappings ON field_name = 'item' AND label = item
