-- uses: complete_features
SELECT
    neighbourhood,
    zone,
    CASE
        WHEN min(COLUMNS('^(avg|pct|cuisine)_.*')) OVER () = max(COLUMNS('^(avg|pct|cuisine)_.*')) OVER ()
        THEN 0
        ELSE (COLUMNS('^(avg|pct|cuisine)_.*') - avg(COLUMNS('^(avg|pct|cuisine)_.*')) OVER ())
            / stddev_pop(COLUMNS('^(avg|pct|cuisine)_.*')) OVER ()
    END AS "z_\0"
FROM complete_features
