-- uses: keyed_postings
-- DuckDB's levenshtein counts bytes, so each pair's characters beyond ASCII become spare capitals first.
WITH RECURSIVE names AS (
    SELECT company, lower(rtrim(headquarters, ' ')) AS seat, count(*) AS postings, regexp_replace(company, '( inc\.|, llc| ltd)$', '') AS core
    FROM keyed_postings WHERE company IS NOT NULL AND seat NOT IN ('', '-1') GROUP BY 1, 2
), links AS (
    SELECT seat, a.company AS one, b.company AS other, array_to_string(list_distinct(regexp_extract_all(a.core || b.core, '[^\x00-\x7F]')), '') AS wide
    FROM names AS a JOIN names AS b USING (seat)
    WHERE a.core = b.core OR least(length(a.core), length(b.core)) >= 6
        AND levenshtein(translate(a.core, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), translate(b.core, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) = 1
), reach AS (
    SELECT seat, company AS origin, company AS reached FROM names
    UNION SELECT reach.seat, origin, other FROM reach JOIN links ON links.seat = reach.seat AND one = reached
)
SELECT own.company, own.seat AS headquarters, own.postings,
    first(member.company ORDER BY member.postings DESC, member.company) AS canonical_company, count(*) AS cluster_size
FROM names AS own
JOIN reach ON reach.seat = own.seat AND origin = own.company
JOIN names AS member ON member.seat = own.seat AND member.company = reached
GROUP BY 1, 2, 3
