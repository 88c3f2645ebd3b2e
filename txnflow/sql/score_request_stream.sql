-- Final result of scoring the requests as a stream: every request scored with the latest model, or rejected.
WITH model AS (
    SELECT * FROM model_meta ORDER BY CAST(trained_at AS TIMESTAMPTZ) DESC, model_id DESC LIMIT 1
),
terms AS (SELECT unnest(terms, recursive := true) FROM model),
checked AS (
    SELECT request_id, received_at, amount, item_count, payment_method, country,
        CASE WHEN amount IS NULL OR item_count IS NULL OR payment_method IS NULL OR country IS NULL THEN 'missing_feature'
             WHEN isnan(amount) OR isinf(amount) OR amount < 0 THEN 'amount_out_of_range'
             WHEN item_count < 1 THEN 'item_count_out_of_range' END AS reject_reason
    FROM score_requests
),
margins AS (
    SELECT c.request_id, c.received_at, c.amount, c.item_count, c.payment_method, c.country, c.reject_reason,
        (SELECT intercept FROM model)
        + coalesce((SELECT weight FROM terms WHERE column_name = 'amount' AND category IS NULL) * c.amount
                   / (SELECT scale FROM terms WHERE column_name = 'amount' AND category IS NULL), 0)
        + coalesce((SELECT weight FROM terms WHERE column_name = 'item_count' AND category IS NULL) * c.item_count
                   / (SELECT scale FROM terms WHERE column_name = 'item_count' AND category IS NULL), 0)
        + coalesce((SELECT weight FROM terms t WHERE t.column_name = 'payment_method' AND t.category = c.payment_method), 0)
        + coalesce((SELECT weight FROM terms t WHERE t.column_name = 'country' AND t.category = c.country), 0) AS z
    FROM checked c
)
SELECT request_id, received_at,
    CASE WHEN reject_reason IS NULL THEN 1 / (1 + exp(-z)) END AS high_value_score,
    CASE WHEN reject_reason IS NULL THEN CAST(1 / (1 + exp(-z)) >= 0.5 AS INTEGER) END AS pred_is_high_value,
    CASE WHEN reject_reason IS NULL THEN (SELECT model_dt FROM model) END AS model_dt,
    reject_reason
FROM margins
