-- The model terms and the rating of the facts whose rating, votes and cost make sense.
SELECT
    id,
    (online_order_flag IS TRUE)::double AS online_order,
    (book_table_flag IS TRUE)::double AS book_table,
    ln(1.0 + votes) AS log_votes,
    ln(1.0 + avg_cost_for_two) AS log_cost,
    rating::double AS rating
FROM fact_restaurant_performance
WHERE rating BETWEEN 0 AND 5 AND votes >= 0 AND avg_cost_for_two >= 0
ORDER BY id
