-- Transaction ids landed more than once: copies, distinct versions, landing days, sources.
SELECT transaction_id,
    CAST(count(*) AS BIGINT) AS copies,
    CAST(count(DISTINCT (transaction_id, event_time, customer_id, amount, currency, item_count, payment_method, country)) AS BIGINT) AS versions,
    CAST(count(DISTINCT landing_dt) AS BIGINT) AS landing_days,
    list_sort(list_distinct(list(source))) AS sources
FROM txn_raw
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
