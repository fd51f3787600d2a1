-- Every line of a known order, with the order's user and details.
WITH lines AS (
    SELECT 'prior' AS source, * FROM prior_lines
    UNION ALL
    SELECT 'last', * FROM last_lines
)
SELECT source, order_id, user_id, order_number, order_dow, order_hour_of_day,
    product_id, add_to_cart_order, reordered
FROM lines
JOIN shop_orders USING (order_id)
