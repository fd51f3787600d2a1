-- Orders per hour of the day.
SELECT order_hour_of_day, count(*) AS n_orders
FROM shop_orders
WHERE order_hour_of_day IS NOT NULL
GROUP BY order_hour_of_day
