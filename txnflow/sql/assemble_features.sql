-- Feature vectors of the training day: scaled numerics, then one-hot indicators in code-point order.
WITH enriched AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ)
        END AS ts_tz
    FROM txn_raw
),
timed AS (
    SELECT * EXCLUDE (ts_tz),
        CAST(ts_tz AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_ts,
        strftime(ts_tz AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt
    FROM enriched
),
nulled AS (
    SELECT * REPLACE (
        CASE WHEN amount < 0 THEN NULL ELSE amount END AS amount,
        CASE WHEN item_count <= 0 THEN NULL ELSE item_count END AS item_count)
    FROM timed
),
complete AS (
    SELECT * FROM nulled
    WHERE transaction_id IS NOT NULL AND event_time IS NOT NULL AND customer_id IS NOT NULL
      AND amount IS NOT NULL AND NOT isnan(amount) AND currency IS NOT NULL AND item_count IS NOT NULL
      AND payment_method IS NOT NULL AND country IS NOT NULL AND event_ts IS NOT NULL AND dt IS NOT NULL
),
batch AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY landing_dt, transaction_id ORDER BY event_ts, event_time, customer_id, amount, currency, item_count, payment_method, country) = 1
),
days AS (SELECT DISTINCT landing_dt FROM txn_raw),
obs AS (
    SELECT d.landing_dt,
        count(b.transaction_id) AS o1,
        count(*) FILTER (WHERE b.transaction_id IS NOT NULL AND b.amount IS NULL) AS o2,
        count(*) FILTER (WHERE b.transaction_id IS NOT NULL AND b.customer_id IS NULL) AS o3,
        count(*) FILTER (WHERE b.currency IS NOT NULL AND b.currency NOT IN ('USD', 'EUR', 'GBP', 'JPY')) AS o4,
        count(*) FILTER (WHERE b.amount IS NOT NULL AND NOT (b.amount >= 0.01 AND b.amount <= 999999)) AS o5
    FROM days d LEFT JOIN batch b ON b.landing_dt = d.landing_dt
    GROUP BY d.landing_dt
),
processed AS (
    SELECT b.* FROM batch b JOIN obs o ON o.landing_dt = b.landing_dt
    WHERE o.o1 >= 1 AND o.o2 = 0 AND o.o3 = 0 AND o.o4 = 0 AND o.o5 = 0
),
training AS (
    SELECT transaction_id, event_time, customer_id, amount, currency, item_count, payment_method, country, event_ts, dt FROM processed
    QUALIFY row_number() OVER (PARTITION BY dt, transaction_id ORDER BY event_ts, event_time, customer_id, amount, currency, item_count, payment_method, country) = 1
),
trainable AS (
    SELECT dt FROM training GROUP BY dt
    HAVING count(*) FILTER (WHERE amount >= 200.0) > 0 AND count(*) FILTER (WHERE amount < 200.0) > 0
),
train_day AS (SELECT max(dt) AS dt FROM trainable),
day_rows AS (SELECT t.* FROM training t JOIN train_day d ON t.dt = d.dt),
scales AS (
    SELECT CASE WHEN stddev_pop(amount) = 0 THEN 1.0 ELSE stddev_pop(amount) END AS sa,
           CASE WHEN stddev_pop(CAST(item_count AS DOUBLE)) = 0 THEN 1.0 ELSE stddev_pop(CAST(item_count AS DOUBLE)) END AS si
    FROM day_rows
),
cats AS (
    SELECT list_sort(list_distinct(list(payment_method))) AS methods,
           list_sort(list_distinct(list(country))) AS countries
    FROM day_rows
)
SELECT r.transaction_id,
    list_concat(
        [r.amount / (SELECT sa FROM scales), CAST(r.item_count AS DOUBLE) / (SELECT si FROM scales)],
        list_transform((SELECT methods FROM cats), lambda m: CASE WHEN r.payment_method = m THEN 1.0 ELSE 0.0 END),
        list_transform((SELECT countries FROM cats), lambda k: CASE WHEN r.country = k THEN 1.0 ELSE 0.0 END)
    ) AS features
FROM day_rows r
