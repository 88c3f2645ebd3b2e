-- Every landing day: whether its clean batch passes the contract, its clean rows and failed checks in order.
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
status AS (
    SELECT landing_dt,
        o1 >= 1 AND o2 = 0 AND o3 = 0 AND o4 = 0 AND o5 = 0 AS published,
        CAST(o1 AS BIGINT) AS clean_rows,
        list_filter(
            [CASE WHEN o1 < 1 THEN 'row_count_between' END, CASE WHEN o2 > 0 THEN 'not_null' END,
             CASE WHEN o3 > 0 THEN 'not_null' END, CASE WHEN o4 > 0 THEN 'in_set' END,
             CASE WHEN o5 > 0 THEN 'between' END],
            lambda x: x IS NOT NULL) AS failed_checks
    FROM obs
)
SELECT landing_dt, published, clean_rows, failed_checks FROM status
