WITH o AS (SELECT CAST(make_timestamp(epoch_us("Timestamp")) AS DATE) AS day, CASE WHEN regexp_full_match(SpanAttributes['app.order.amount'], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(SpanAttributes['app.order.amount'] AS DOUBLE) END AS amount
           FROM otel_traces WHERE ServiceName = 'checkout' AND SpanName = 'oteldemo.CheckoutService/PlaceOrder')
SELECT day, CAST(count(*) AS BIGINT) AS orders, CAST(count(amount) AS BIGINT) AS with_amount,
       quantile_cont(amount, 0.95) AS p95_amount, avg(amount) AS avg_amount
FROM o GROUP BY day
