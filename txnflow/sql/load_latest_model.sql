-- The saved model with the latest training time, compared as instants.
SELECT true AS loaded, model_id, model_dt, trained_at
FROM model_meta
ORDER BY CAST(trained_at AS TIMESTAMPTZ) DESC, model_id DESC
LIMIT 1
