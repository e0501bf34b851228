-- uses: dashboard_dataset
SELECT *
FROM dashboard_dataset
WHERE zone IN ('South', 'East')
    AND type_name IN ('Counter Meals', 'Family Table', 'Coffee Room')
    AND online_order_flag
