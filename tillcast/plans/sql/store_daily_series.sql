-- One row per store and day (NULL day included) with counts and sums of the day's rows.
SELECT store, date, count(*) AS n_rows, count(sales) AS sales_rows, CAST(sum(sales) AS BIGINT) AS sales_sum,
       count(customers) AS customer_rows, CAST(sum(customers) AS BIGINT) AS customers_sum,
       CAST(sum(CASE WHEN open THEN 1 ELSE 0 END) AS BIGINT) AS open_rows,
       count(CASE WHEN promo THEN sales END) AS promo_sales_rows,
       CAST(sum(CASE WHEN schoolholiday OR stateholiday = 't' THEN 1 ELSE 0 END) AS BIGINT) AS holiday_rows
FROM shop_records GROUP BY store, date
