WITH measures AS (
    SELECT
        id,
        unnest(range(5)) AS place,
        unnest(['rating', 'votes', 'avg_cost_for_two', 'online_order_flag', 'book_table_flag']) AS name,
        unnest([
            rating::double,
            votes::double,
            avg_cost_for_two::double,
            (online_order_flag IS TRUE)::double,
            (book_table_flag IS TRUE)::double
        ]) AS x
    FROM fact_restaurant_performance
    WHERE rating IS NOT NULL
),
names AS (
    SELECT
        unnest(range(5)) AS place,
        unnest(['rating', 'votes', 'avg_cost_for_two', 'online_order_flag', 'book_table_flag']) AS name
)
SELECT
    one.name AS measure_a,
    other.name AS measure_b,
    count(a.x) AS listings,
    CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM names one
JOIN names other ON one.place < other.place
LEFT JOIN (measures a JOIN measures b ON a.id = b.id AND a.x IS NOT NULL AND b.x IS NOT NULL)
    ON a.place = one.place AND b.place = other.place
GROUP BY one.name, other.name
