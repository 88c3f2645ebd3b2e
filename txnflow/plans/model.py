"""Training and scoring jobs for the high-value classifier."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.time import parse_instant, utc_today
from txnflow.operators import model as M
from txnflow.operators.clean import dedupe_by_key
from txnflow.operators.history import customer_history
from txnflow.operators.open_sets import TERMS_SCHEMA, fit_open_sets
from txnflow.operators.publication import training_rows
from txnflow.schema import RECORD_FIELDS
from txnflow.session import shared_work_dir
from txnflow.sinks.lake import write_by_day
from txnflow.sources.tables import require_rows

META_SCHEMA = (
    "model_dt string, threshold_amount double, label_column string, numeric_columns array<string>, "
    "categorical_columns array<string>, intercept double, "
    "terms array<struct<column_name: string, category: string, scale: double, weight: double>>, trained_at string"
)


def choose_run_day(markers: DataFrame, day: str | None = None) -> DataFrame:
    """One row: the given day, else the day of the most recent run (latest ``updated_at``
    as an instant, ties to the greatest day), else today's UTC date."""
    latest = markers.agg(
        F.max_by("last_processed_dt", F.struct(parse_instant("updated_at"), F.col("last_processed_dt"))).alias("_d")
    )
    if day is not None:
        return latest.select(F.lit(day).alias("run_dt"), F.lit(False).alias("from_marker"))
    return latest.select(
        F.coalesce(F.col("_d"), utc_today()).alias("run_dt"), F.col("_d").isNotNull().alias("from_marker")
    )


def day_training_set(processed: DataFrame, day: str | None) -> DataFrame:
    """The training rows of one event day (all days when ``day`` is None)."""
    rows = training_rows(processed.select(*RECORD_FIELDS, "event_ts", "dt"))
    return rows if day is None else rows.where(F.col("dt") == F.lit(day))


def fit_day(
    processed: DataFrame, day: str | None, settings: M.TrainingSettings = M.TrainingSettings()
) -> tuple[M.LinearModel, M.FeatureSpec]:
    """Label, learn the features and fit the classifier on one event day (or all days)."""
    from pyspark import StorageLevel

    missing = {*settings.numeric, *settings.categorical} - {*RECORD_FIELDS, "event_ts", "dt"}
    if missing:
        raise M.TrainingDataError(f"no such feature column(s): {sorted(missing)}")
    # The rows feed three passes (statistics, categories, the fit): keep them
    # for the duration of the fit instead of recomputing them from the raw zone.
    train = M.threshold_label(day_training_set(processed, day), settings.threshold, label=settings.label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        spec = M.learn_features(train, settings.numeric, settings.categorical, label=settings.label)
        return M.fit_logistic(train, spec, settings.label), spec
    finally:
        train.unpersist()


def model_meta_row(spark: SparkSession, model: M.LinearModel, day: str, settings: M.TrainingSettings, trained_at: str) -> DataFrame:
    return spark.createDataFrame(
        [
            (
                day,
                float(settings.threshold),
                settings.label,
                list(settings.numeric),
                list(settings.categorical),
                model.intercept,
                [(t["column_name"], t["category"], t["scale"], t["weight"]) for t in model.terms],
                trained_at,
            )
        ],
        META_SCHEMA,
    )


def train_high_value_model(
    spark: SparkSession,
    processed: DataFrame,
    models_root: str,
    day: str | None,
    settings: M.TrainingSettings = M.TrainingSettings(),
    now: _dt.datetime | None = None,
) -> DataFrame:
    """Fit on one event day (all days when None) and save the model with its lineage; returns the metadata row.

    The fitted MLlib model and its metadata are written to ``current`` (replacing
    the previous model) and to ``dt=<day>`` (one copy per training day), and the
    metadata row is appended to the ``model_meta`` registry.  Nothing is saved
    when the training set is empty or has one class, or a configured column does not exist.
    A model of all days is kept under the latest one.
    """
    model, _ = fit_day(processed, day, settings)
    return save_model(spark, model, models_root, day or processed.agg(F.max("dt")).first()[0], settings, now)


def save_model(
    spark: SparkSession, model: M.LinearModel, models_root: str, day: str, settings: M.TrainingSettings, now: _dt.datetime | None = None
) -> DataFrame:
    """Write a fitted model with its metadata as the current one and as that of ``day``, and register it."""
    trained_at = (now or _dt.datetime.now(_dt.timezone.utc)).astimezone(_dt.timezone.utc).replace(microsecond=0).isoformat()
    meta = model_meta_row(spark, model, day, settings, trained_at)
    for where in (f"{models_root}/current", f"{models_root}/dt={day}"):
        model.fitted.write().overwrite().save(f"{where}/model")
        meta.coalesce(1).write.mode("overwrite").json(f"{where}/meta")
    meta.coalesce(1).write.mode("append").parquet(f"{models_root}/model_meta")
    return meta


HISTORY_SETTINGS = M.TrainingSettings(numeric=("item_count", "past_payments", "past_amount", "past_high_value"))


def train_on_customer_history(
    spark: SparkSession, processed: DataFrame, models_root: str, folder: str, test_days: int = 7, settings: M.TrainingSettings = HISTORY_SETTINGS
) -> DataFrame:
    """Predict high-value payments from the customer's earlier ones; returns every payment, scored by the saved model.

    The last ``test_days`` event days are left out of training (``fitted`` is false), to test
    the model on.  ``folder`` takes the payments with their features.
    """
    rows = dedupe_by_key(processed.select(*RECORD_FIELDS, "event_ts", "dt"))
    M.threshold_label(customer_history(rows, threshold=settings.threshold), settings.threshold, label=settings.label).write.parquet(folder)
    rows = spark.read.parquet(folder)
    latest = rows.agg(F.max("dt")).first()[0]
    rows = rows.withColumn("fitted", F.date_diff(F.lit(latest).cast("date"), F.col("dt").cast("date")) >= test_days)
    train = rows.where("fitted")
    spec = M.learn_features(train, settings.numeric, settings.categorical, label=settings.label)
    model = M.fit_logistic(train, spec, settings.label)
    save_model(spark, model, models_root, train.agg(F.max("dt")).first()[0], settings)
    saved = M.model_from_row(M.latest_model_row(read_model_registry(spark, models_root)).first())
    return M.score(rows, saved).select("transaction_id", "dt", "past_payments", "past_amount", "past_high_value", settings.label, "fitted", "high_value_score")


def train_with_open_sets(
    processed: DataFrame, root: str, settings: M.TrainingSettings, now: _dt.datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Fit on all event days over categories of any number, and save the terms as a table next to their metadata.

    Returns the labelled training rows and the saved terms.  Nothing is saved when the
    training set is empty or has one class.
    """
    spark = processed.sparkSession
    folder = shared_work_dir(spark)
    M.threshold_label(day_training_set(processed, None), settings.threshold, label=settings.label).write.parquet(f"{folder}/train")
    train = spark.read.parquet(f"{folder}/train")
    terms = fit_open_sets(train, settings, f"{folder}/categories")
    trained_at = (now or _dt.datetime.now(_dt.timezone.utc)).astimezone(_dt.timezone.utc).replace(microsecond=0).isoformat()
    terms.write.mode("overwrite").parquet(f"{root}/terms")
    meta = [(trained_at, settings.threshold, settings.label, list(settings.numeric), list(settings.categorical))]
    columns = "trained_at string, threshold_amount double, label_column string, numeric_columns array<string>, categorical_columns array<string>"
    spark.createDataFrame(meta, columns).write.mode("overwrite").json(f"{root}/meta")
    return train, spark.read.schema(TERMS_SCHEMA).parquet(f"{root}/terms")


def read_model_registry(spark: SparkSession, models_root: str) -> DataFrame:
    return spark.read.schema(META_SCHEMA).parquet(f"{models_root}/model_meta")


def load_latest_model_report(model_meta: DataFrame) -> DataFrame:
    """One row: whether a model is loaded, and its id, day and training time."""
    latest = M.latest_model_row(model_meta)
    id_col = F.col("model_id") if "model_id" in model_meta.columns else F.lit(None).cast("bigint")
    return latest.select(
        F.col("trained_at").isNotNull().alias("loaded"),
        id_col.cast("bigint").alias("model_id"),
        "model_dt",
        "trained_at",
    )


def require_model(model_meta: DataFrame) -> M.LinearModel:
    model = M.load_latest_model(model_meta)
    if model is None:
        raise LookupError("no saved model")
    return model


def score_labelled(processed: DataFrame, meta: Row) -> DataFrame:
    """Every training row with the label and score of a saved model, given its registry row.

    Label, threshold and features are those that the row names, whatever today's defaults are.
    """
    rows = M.threshold_label(day_training_set(processed, None), meta["threshold_amount"], label=meta["label_column"])
    used = dict.fromkeys(["transaction_id", "dt", meta["label_column"], *meta["numeric_columns"], *meta["categorical_columns"]])
    scored = M.score(rows.select(*used), M.model_from_row(meta))
    return scored.select("transaction_id", "dt", meta["label_column"], "high_value_score")


def score_days(
    processed: DataFrame, model_meta: DataFrame, predictions_root: str | None, day: str | None = None
) -> DataFrame:
    """Score the training rows of one event day (all days when None) with the latest model.

    With ``predictions_root`` the scored days' partitions are replaced and the
    stored predictions are returned; otherwise the scores are returned directly.
    """
    model = require_model(model_meta)
    rows = day_training_set(processed, day)
    if day is not None:
        require_rows(rows, f"event day {day}")
    scored = M.score(rows.select(*RECORD_FIELDS, "dt"), model)
    if predictions_root is None:
        return scored
    write_by_day(scored, predictions_root)
    stored = processed.sparkSession.read.parquet(predictions_root).select(*scored.columns)
    if day is not None:
        return stored.where(F.col("dt") == F.lit(day))
    return stored
