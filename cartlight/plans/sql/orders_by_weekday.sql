-- Orders per day of the week.
SELECT order_dow,
    CASE order_dow
        WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
        WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday'
    END AS weekday,
    count(*) AS n_orders
FROM shop_orders
WHERE order_dow IS NOT NULL
GROUP BY order_dow
