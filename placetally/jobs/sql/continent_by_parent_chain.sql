WITH RECURSIVE walks AS (
    SELECT place, place AS reached, [place] AS visited FROM place_parents
    UNION ALL
    SELECT walks.place, parent, list_append(visited, parent)
    FROM walks JOIN place_parents p ON p.place = reached
    WHERE NOT list_contains(visited, parent)
        AND reached NOT IN (SELECT country FROM continent_lookup)
)
SELECT place, coalesce(continent, 'Other') AS continent, country AS anchor,
    (len(visited) - 1)::INT AS hops
FROM place_parents
LEFT JOIN (FROM walks JOIN continent_lookup ON country = reached) USING (place)
