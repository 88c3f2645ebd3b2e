"""txnflow: a Spark-native pipeline for payment transactions.

Records land from REST responses, CSV and JSON-lines batch files and a message
topic into a partitioned raw zone; they are cleaned and deduplicated, gated on a
data contract, published as partitioned Parquet with daily metrics, and used to
train and apply a high-value transaction classifier.  Every stage is a Spark
DataFrame transformation or a Structured Streaming query.
"""

from txnflow.session import configure_session

__all__ = ["configure_session"]
