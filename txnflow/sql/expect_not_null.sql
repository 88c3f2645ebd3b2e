-- Nulls per record field and landing day in the raw zone.
WITH counts AS (
    SELECT landing_dt,
        count(*) FILTER (WHERE transaction_id IS NULL) AS transaction_id,
        count(*) FILTER (WHERE event_time IS NULL) AS event_time,
        count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
        count(*) FILTER (WHERE amount IS NULL) AS amount,
        count(*) FILTER (WHERE currency IS NULL) AS currency,
        count(*) FILTER (WHERE item_count IS NULL) AS item_count,
        count(*) FILTER (WHERE payment_method IS NULL) AS payment_method,
        count(*) FILTER (WHERE country IS NULL) AS country
    FROM txn_raw GROUP BY landing_dt
),
long AS (UNPIVOT counts ON COLUMNS(* EXCLUDE (landing_dt)) INTO NAME column_name VALUE null_count)
SELECT landing_dt, column_name, CAST(null_count AS BIGINT) AS null_count, null_count = 0 AS passed FROM long
