"""The whole daily run on one session: land, process, train, score.

1. Land the day's REST responses and batch files in the raw zone (and the
   topic's records for that day, which the streaming job lands continuously).
2. Process the landing day: clean, gate on the contract, publish processed rows,
   metrics and the snapshot, record the run.
3. Train on the day chosen from the run log (falling back to the latest event
   day that holds both classes) and save the model.
4. Score the chosen day with the newly saved model and store the predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.operators.model import threshold_label
from txnflow.plans import daily, ingest
from txnflow.plans import model as P
from txnflow.schema import RECORD_FIELDS
from txnflow.session import configure_session
from txnflow.sinks.lake import LakePaths, land_raw, read_run_log
from txnflow.sources.tables import read_processed, read_raw_zone


def _trainable_days(processed: DataFrame) -> DataFrame:
    rows = threshold_label(P.day_training_set(processed, None))
    agg = rows.groupBy("dt").agg(F.count(F.lit(1)).alias("n"), F.sum("is_high_value").alias("p"))
    return agg.where((F.col("p") > 0) & (F.col("p") < F.col("n"))).select("dt")


def daily_run(
    spark: SparkSession,
    rest_pulls: DataFrame,
    file_lines: DataFrame,
    stream_landed: DataFrame,
    lake: LakePaths,
    landing_dt: str | None = None,
) -> DataFrame:
    """Run every stage; returns the stored predictions of the scored day.

    With ``landing_dt`` only that day is landed and processed, and a day that
    yields no records or breaks the contract fails the run.  Without it, every
    pending day is landed and processed (a catch-up run), and days that break
    the contract are reported by the daily job and left unpublished.
    """
    configure_session(spark)
    days = None if landing_dt is None else [landing_dt]
    ingest.land_rest_pulls(spark, rest_pulls, lake, days=days)
    ingest.land_batch_files(spark, file_lines, lake, days=days)
    kafka = stream_landed if landing_dt is None else stream_landed.where(F.col("landing_dt") == F.lit(landing_dt))
    land_raw(kafka.select(*RECORD_FIELDS, "landing_dt"), lake.raw, "kafka", "kafka-stream")

    raw = read_raw_zone(spark, lake.raw).withColumnRenamed("batch", "batch_id")
    daily.process_landing_days(spark, raw, lake, days=days, resume=landing_dt is None, strict=landing_dt is not None)

    processed = read_processed(spark, lake.processed)
    day = P.choose_run_day(read_run_log(spark, lake.run_log)).collect()[0]["run_dt"]
    trainable = _trainable_days(processed)
    if trainable.where(F.col("dt") == F.lit(day)).isEmpty():
        day = trainable.agg(F.max("dt")).collect()[0][0]
    if day is None:
        raise ValueError("no processed event day holds both classes")
    P.train_high_value_model(spark, processed, lake.models, day)
    registry = P.read_model_registry(spark, lake.models)
    return P.score_days(processed, registry, lake.predictions, day)
