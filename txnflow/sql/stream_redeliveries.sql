-- Messages whose value repeats an earlier message's value; the first by (kafka_ts, partition, offset) is the original.
WITH ranked AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, value,
        first_value(kafka_partition) OVER w AS first_partition,
        first_value(kafka_offset) OVER w AS first_offset,
        first_value(kafka_ts) OVER w AS first_ts,
        row_number() OVER w AS rn
    FROM stream_messages
    WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY value ORDER BY kafka_ts, kafka_partition, kafka_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT kafka_partition, kafka_offset, first_partition, first_offset,
    CAST(epoch_us(kafka_ts) - epoch_us(first_ts) AS BIGINT) AS delay_us
FROM ranked WHERE rn > 1
