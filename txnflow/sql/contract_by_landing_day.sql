-- The transaction contract's five checks for every landing day's own clean batch.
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
clean AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY landing_dt, transaction_id ORDER BY event_ts, event_time, customer_id, amount, currency, item_count, payment_method, country) = 1
),
days AS (SELECT DISTINCT landing_dt FROM txn_raw),
obs AS (
    SELECT d.landing_dt,
        count(c.transaction_id) AS o1,
        count(*) FILTER (WHERE c.transaction_id IS NOT NULL AND c.amount IS NULL) AS o2,
        count(*) FILTER (WHERE c.transaction_id IS NOT NULL AND c.customer_id IS NULL) AS o3,
        count(*) FILTER (WHERE c.currency IS NOT NULL AND c.currency NOT IN ('USD', 'EUR', 'GBP', 'JPY')) AS o4,
        count(*) FILTER (WHERE c.amount IS NOT NULL AND NOT (c.amount >= 0.01 AND c.amount <= 999999)) AS o5
    FROM days d LEFT JOIN clean c ON c.landing_dt = d.landing_dt
    GROUP BY d.landing_dt
)
SELECT landing_dt, 1 AS check_no, 'row_count_between' AS expectation, CAST(NULL AS VARCHAR) AS column_name, CAST(o1 AS BIGINT) AS observed, o1 >= 1 AS passed FROM obs
UNION ALL SELECT landing_dt, 2, 'not_null', 'amount', CAST(o2 AS BIGINT), o2 = 0 FROM obs
UNION ALL SELECT landing_dt, 3, 'not_null', 'customer_id', CAST(o3 AS BIGINT), o3 = 0 FROM obs
UNION ALL SELECT landing_dt, 4, 'in_set', 'currency', CAST(o4 AS BIGINT), o4 = 0 FROM obs
UNION ALL SELECT landing_dt, 5, 'between', 'amount', CAST(o5 AS BIGINT), o5 = 0 FROM obs
