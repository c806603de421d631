-- uses: keyed_postings
WITH RECURSIVE listings AS (
    SELECT company, lower(trim(entry, ' ')) AS rival
    FROM (SELECT company, unnest(string_split(competitors, ',')) AS entry FROM keyed_postings)
    WHERE rival NOT IN ('', '-1', 'unknown', company)
), links AS (
    SELECT company AS one, rival AS other FROM listings UNION SELECT rival, company FROM listings
), names AS (
    SELECT company AS name FROM keyed_postings WHERE company IS NOT NULL UNION SELECT one FROM links
), reach AS (
    SELECT name, name AS reached FROM names UNION SELECT name, other FROM reach JOIN links ON one = reached
)
SELECT name AS company, min(reached) AS market, count(*) AS market_size, (SELECT count(*) FROM links WHERE one = name) AS rivals,
    EXISTS (SELECT 1 FROM keyed_postings AS p WHERE p.company = name) AS has_postings
FROM reach GROUP BY name
