-- Every saved model on the training rows of the event days after its own; the AUC counts all pairs of a positive and a negative row.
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
margins AS (
    SELECT m.model_id, t.amount >= m.threshold_amount AS positive,
        m.intercept + list_sum(list_transform(m.terms, lambda x:
            CASE WHEN x.column_name = 'amount' THEN x.weight * t.amount / x.scale
                 WHEN x.column_name = 'item_count' THEN x.weight * t.item_count / x.scale
                 WHEN x.column_name = 'payment_method' AND x.category = t.payment_method THEN x.weight
                 WHEN x.column_name = 'country' AND x.category = t.country THEN x.weight ELSE 0 END)) AS z
    FROM model_meta m JOIN training t ON t.dt > m.model_dt
),
-- Terms may be added in another order: equal margins are those that agree to 12 places.
rounded AS (SELECT model_id, positive, z, round(z, 12) AS r FROM margins),
ranked AS (
    SELECT *, (min(n) OVER (PARTITION BY model_id, r) + max(n) OVER (PARTITION BY model_id, r)) / 2.0 AS place
    FROM (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY r) AS n FROM rounded)
),
tested AS (
    SELECT model_id, count(*) AS n, count(*) FILTER (WHERE positive) AS p, count(*) FILTER (WHERE z >= 0) AS predicted,
        count(*) FILTER (WHERE positive AND z >= 0) AS hits,
        avg(CASE WHEN positive THEN greatest(-z, 0) + ln(1 + exp(-abs(z))) ELSE greatest(z, 0) + ln(1 + exp(-abs(z))) END) AS log_loss,
        sum(place) FILTER (WHERE positive) AS places
    FROM ranked GROUP BY model_id
)
SELECT m.model_id, coalesce(n, 0) AS test_rows, coalesce(p, 0) AS positives, coalesce(predicted, 0) AS predicted, coalesce(hits, 0) AS hits, log_loss,
    CASE WHEN p > 0 AND p < n THEN (places - p * (p + 1) / 2.0) / (CAST(p AS DOUBLE) * (n - p)) END AS auc
FROM model_meta m LEFT JOIN tested USING (model_id)
