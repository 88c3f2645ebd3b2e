-- Distance between each day's valid scoring requests and the latest model's training rows, over all values of either.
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
latest AS (SELECT model_dt FROM model_meta ORDER BY CAST(trained_at AS TIMESTAMPTZ) DESC, model_id DESC LIMIT 1),
baseline AS (
    SELECT * FROM processed WHERE dt = (SELECT model_dt FROM latest)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY event_ts, event_time, customer_id, amount, currency, item_count, payment_method, country) = 1
),
requests AS (
    SELECT strftime(received_at, '%Y-%m-%d') AS day, amount, item_count, payment_method, country FROM score_requests
    WHERE amount >= 0 AND NOT isnan(amount) AND NOT isinf(amount) AND item_count >= 1 AND payment_method IS NOT NULL AND country IS NOT NULL
),
request_days AS (SELECT day, count(*) AS requests FROM requests GROUP BY day),
base AS (SELECT nullif(count(*), 0) AS n FROM baseline),
numbers AS (
    SELECT day, 'amount' AS column_name, amount AS v FROM requests UNION ALL SELECT day, 'item_count', item_count FROM requests
    UNION ALL SELECT NULL, 'amount', amount FROM baseline UNION ALL SELECT NULL, 'item_count', item_count FROM baseline
),
points AS (SELECT DISTINCT column_name, v FROM numbers),
upto AS (
    SELECT d.day, p.column_name, p.v,
        sum(coalesce(r.n, 0)) OVER w AS asked, sum(coalesce(b.n, 0)) OVER w AS known
    FROM request_days d CROSS JOIN points p
    LEFT JOIN (SELECT day, column_name, v, count(*) AS n FROM numbers WHERE day IS NOT NULL GROUP BY ALL) r ON r.day = d.day AND r.column_name = p.column_name AND r.v = p.v
    LEFT JOIN (SELECT column_name, v, count(*) AS n FROM numbers WHERE day IS NULL GROUP BY ALL) b ON b.column_name = p.column_name AND b.v = p.v
    WINDOW w AS (PARTITION BY d.day, p.column_name ORDER BY p.v)
),
texts AS (
    SELECT day, 'payment_method' AS column_name, payment_method AS v FROM requests UNION ALL SELECT day, 'country', country FROM requests
    UNION ALL SELECT NULL, 'payment_method', payment_method FROM baseline UNION ALL SELECT NULL, 'country', country FROM baseline
),
shares AS (
    SELECT d.day, p.column_name, p.v,
        (SELECT count(*) FROM texts t WHERE t.day = d.day AND t.column_name = p.column_name AND t.v = p.v) / d.requests
        - (SELECT count(*) FROM texts t WHERE t.day IS NULL AND t.column_name = p.column_name AND t.v = p.v) / (SELECT n FROM base) AS apart
    FROM request_days d CROSS JOIN (SELECT DISTINCT column_name, v FROM texts) p
)
SELECT u.day, u.column_name, any_value(d.requests) AS requests, max(abs(asked / d.requests - known / (SELECT n FROM base))) AS distance
FROM upto u JOIN request_days d ON d.day = u.day GROUP BY u.day, u.column_name
UNION ALL
SELECT s.day, s.column_name, any_value(d.requests), sum(abs(apart)) / 2 FROM shares s JOIN request_days d ON d.day = s.day GROUP BY s.day, s.column_name
