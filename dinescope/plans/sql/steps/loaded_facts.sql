-- The facts of a load as readers get them, without their ids.
-- uses: incoming_facts
SELECT * REPLACE (rating::double AS rating) FROM incoming_facts
