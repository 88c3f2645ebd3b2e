-- Raw rows with negative amounts and non-positive item counts nulled; NaN, zero and infinity kept.
SELECT * REPLACE (
    CASE WHEN amount < 0 THEN NULL ELSE amount END AS amount,
    CASE WHEN item_count <= 0 THEN NULL ELSE item_count END AS item_count)
FROM txn_raw
