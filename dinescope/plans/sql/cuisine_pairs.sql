-- uses: named_cuisines
WITH entries AS MATERIALIZED (
    SELECT listing, cuisine, count(*) OVER (PARTITION BY cuisine) AS n FROM named_cuisines
)
SELECT
    a.cuisine AS cuisine_a,
    b.cuisine AS cuisine_b,
    count(*) AS listings,
    a.n AS listings_a,
    b.n AS listings_b,
    count(*) * (SELECT count(DISTINCT listing) FROM entries) / (a.n * b.n) AS lift
FROM entries a
JOIN entries b ON a.listing = b.listing AND a.cuisine < b.cuisine
GROUP BY a.cuisine, b.cuisine, a.n, b.n
