-- The whole raw table cleaned as one batch: one row per transaction id, earliest event first.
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
)
SELECT transaction_id, event_time, customer_id, amount, currency, item_count, payment_method, country, event_ts, dt
FROM complete
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_ts, event_time, customer_id, amount, currency, item_count, payment_method, country) = 1
