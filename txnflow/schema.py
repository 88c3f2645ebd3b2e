"""The transaction record and the shapes derived from it, declared once."""

from pyspark.sql import types as T

# The eight fields of a transaction record, in their declared order.
RECORD_FIELDS = [
    "transaction_id",
    "event_time",
    "customer_id",
    "amount",
    "currency",
    "item_count",
    "payment_method",
    "country",
]

TEXT_FIELDS = ["transaction_id", "event_time", "customer_id", "currency", "payment_method", "country"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("item_count", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Columns the raw zone adds to every record: the landing day, the source
# (api, files or kafka) and the landing batch.
LANDING_COLUMNS = ["landing_dt", "source", "batch_id"]

# Columns cleaning adds: the parsed event instant and its UTC day.
EVENT_COLUMNS = ["event_ts", "dt"]

METRIC_KEYS = ["dt", "country", "payment_method"]

# Contract defaults for published transactions.
ALLOWED_CURRENCIES = ["USD", "EUR", "GBP", "JPY"]
AMOUNT_MIN = 0.01
AMOUNT_MAX = 999999.0

# Model defaults.
HIGH_VALUE_THRESHOLD = 200.0
LABEL_COLUMN = "is_high_value"
NUMERIC_FEATURES = ["amount", "item_count"]
CATEGORICAL_FEATURES = ["payment_method", "country"]
DECISION_CUTOFF = 0.5
