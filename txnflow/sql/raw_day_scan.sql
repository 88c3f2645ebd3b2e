-- Every raw row of the latest landing day, repeats kept.
SELECT * FROM txn_raw WHERE landing_dt = (SELECT max(landing_dt) FROM txn_raw)
