-- Rows of landing days whose batch fails the contract: bad rows with the checks they fail, and the rest once per transaction.
WITH enriched AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-]\d{2}:\d{2})$') THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ)
        END AS ts_tz
    FROM txn_raw
),
complete AS (
    SELECT transaction_id, event_time, customer_id, amount, currency, item_count, payment_method, country,
        CAST(ts_tz AT TIME ZONE 'UTC' AS TIMESTAMP) AS event_ts, strftime(ts_tz AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt, landing_dt,
        list_filter([CASE WHEN currency NOT IN ('USD', 'EUR', 'GBP', 'JPY') THEN 'in_set' END,
                     CASE WHEN NOT (amount >= 0.01 AND amount <= 999999) THEN 'between' END], lambda x: x IS NOT NULL) AS failed_checks
    FROM enriched
    WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount >= 0 AND NOT isnan(amount) AND currency IS NOT NULL
      AND item_count > 0 AND payment_method IS NOT NULL AND country IS NOT NULL AND ts_tz IS NOT NULL
),
batch AS (
    SELECT * FROM complete
    QUALIFY row_number() OVER (PARTITION BY landing_dt, transaction_id ORDER BY event_ts, event_time, customer_id, amount, currency, item_count, payment_method, country) = 1
),
failed AS (SELECT DISTINCT landing_dt FROM batch WHERE len(failed_checks) > 0),
published AS (
    SELECT * FROM complete WHERE len(failed_checks) = 0
    QUALIFY row_number() OVER (PARTITION BY landing_dt, transaction_id ORDER BY event_ts, event_time, customer_id, amount, currency, item_count, payment_method, country) = 1
)
SELECT * FROM published WHERE landing_dt IN (SELECT landing_dt FROM failed)
UNION ALL
SELECT * FROM complete WHERE len(failed_checks) > 0 AND landing_dt IN (SELECT landing_dt FROM failed)
