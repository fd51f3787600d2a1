-- Nulls per column of the six raw tables; NaN counts as null.
WITH orders_without_nan AS (
    SELECT * REPLACE (nullif(days_since_prior_order, 'NaN'::DOUBLE) AS days_since_prior_order)
    FROM shop_orders
),
filled AS (
    SELECT 'shop_orders' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM orders_without_nan
    UNION ALL BY NAME
    SELECT 'prior_lines' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM prior_lines
    UNION ALL BY NAME
    SELECT 'last_lines' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM last_lines
    UNION ALL BY NAME
    SELECT 'products' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM products
    UNION ALL BY NAME
    SELECT 'aisles' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM aisles
    UNION ALL BY NAME
    SELECT 'departments' AS table_name, count(*) AS n_rows, count(COLUMNS(*))
    FROM departments
),
by_column AS (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, n_rows)) INTO NAME column_name VALUE n_filled
)
SELECT table_name, column_name, n_rows,
    count(*) OVER (PARTITION BY table_name) AS n_columns,
    n_rows - n_filled AS n_nulls,
    n_nulls / nullif(n_rows, 0) AS null_share
FROM by_column
