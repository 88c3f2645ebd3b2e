-- Daily metrics after each landing day, computed anew from all rows landed so far, where they differ from those before it.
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
landings AS (SELECT DISTINCT landing_dt FROM processed),
landed AS (
    SELECT l.landing_dt AS after_dt, p.* FROM landings l JOIN processed p ON p.landing_dt <= l.landing_dt
    QUALIFY row_number() OVER (PARTITION BY l.landing_dt, dt, transaction_id ORDER BY event_ts, event_time, customer_id, amount, currency, item_count, payment_method, country) = 1
),
agg AS (
    SELECT after_dt, dt, country, payment_method, count(*) AS n,
        sum(CAST(round(amount * 100) AS HUGEINT)) AS cents, sum(item_count) AS items
    FROM landed GROUP BY ALL
),
keys AS (SELECT DISTINCT dt, country, payment_method FROM agg),
known AS (
    SELECT l.landing_dt, k.dt, k.country, k.payment_method, coalesce(a.n, 0) AS txn_count, a.cents, coalesce(a.items, 0) AS total_items
    FROM landings l CROSS JOIN keys k
    LEFT JOIN agg a ON a.after_dt = l.landing_dt AND a.dt = k.dt AND a.country = k.country AND a.payment_method = k.payment_method
),
measured AS (
    SELECT landing_dt, dt, country, payment_method, CAST(txn_count AS BIGINT) AS txn_count, CAST(cents AS DOUBLE) / 100 AS total_amount,
        CASE WHEN txn_count > 0 THEN CAST((2 * cents + txn_count) // (2 * txn_count) AS DOUBLE) / 100 END AS avg_amount,
        CAST(total_items AS BIGINT) AS total_items
    FROM known
)
SELECT * FROM measured
QUALIFY (txn_count, coalesce(total_amount, -1), coalesce(avg_amount, -1), total_items)
    IS DISTINCT FROM coalesce(lag((txn_count, coalesce(total_amount, -1), coalesce(avg_amount, -1), total_items)) OVER (PARTITION BY dt, country, payment_method ORDER BY landing_dt),
                              (CAST(0 AS BIGINT), CAST(-1 AS DOUBLE), CAST(-1 AS DOUBLE), CAST(0 AS BIGINT)))
