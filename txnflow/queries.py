"""Named queries over a folder of tables, each a function of ``(spark, tables_dir)``.

Every query reads the pipeline's tables (``txn_raw``, ``file_lines``,
``rest_pulls``, ``stream_messages``, ``score_requests``, ``run_markers``,
``model_meta``), stored as ``{tables_dir}/{name}.parquet``, and returns a
DataFrame.  Queries that take a day default to the latest landing or event day
present, found with one small aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.functions.time import utc_day
from txnflow.operators import audit, clean, contracts, drift, metrics, publication, revisions, schema_drift
from txnflow.session import configure_session
from txnflow.sources import tables
from txnflow.operators import model as M
from txnflow.operators.model import category_slots, numeric_scales, score_requests, term_rows
from txnflow.operators.open_sets import score_open_sets
from txnflow.plans import ingest
from txnflow.plans import model as P
from txnflow.plans import salvage
from txnflow.plans.daily import process_landing_day as run_landing_day
from txnflow.plans.daily import process_landing_days
from txnflow.plans.daily import write_daily_metrics
from txnflow.plans.end_to_end import daily_run
from txnflow.plans.model import choose_run_day as choose_day
from txnflow.plans.model import day_training_set, fit_day, load_latest_model_report, require_model, score_days
from txnflow.schema import ALLOWED_CURRENCIES, AMOUNT_MAX, AMOUNT_MIN, METRIC_KEYS, RECORD_FIELDS
from txnflow.session import shared_work_dir
from txnflow.sinks.lake import LakePaths, OutputFormatError, export_partitioned, read_export, write_processed
from txnflow.sinks.messages import encode_records
from txnflow.sources import files, rest
from txnflow.sources.tables import read_raw_zone
from txnflow.streaming import decode, flushes
from txnflow.streaming.sources import table_stream


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return tables.read_table(spark, tables_dir, "txn_raw")


def latest_landing_day(raw: DataFrame) -> str:
    """The most recent landing day present (one aggregate over the partition column)."""
    return raw.agg(F.max("landing_dt")).collect()[0][0]


# --- cleaning -------------------------------------------------------------------------


def event_time_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its parsed event instant and UTC event day."""
    return clean.event_time_enrich(_raw(spark, tables_dir))


def ingest_stamp(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """Every raw row stamped with one ingestion time."""
    return clean.ingest_stamp(_raw(spark, tables_dir), at)


def null_invalid_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with negative amounts and non-positive item counts nulled."""
    return clean.null_invalid_values(_raw(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that are complete after time parsing and invalid-value nulling."""
    rows = clean.row_clean(_raw(spark, tables_dir))

    return rows.select(*RECORD_FIELDS, "event_ts", "dt", "landing_dt", "source", "batch_id")


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete row per transaction id over the whole raw table."""
    return clean.dedupe_by_key(clean.row_clean(_raw(spark, tables_dir)))


def clean_transactions(spark: SparkSession, tables_dir: str, landing_dt: str | None = None) -> DataFrame:
    """The whole raw table (or one landing day) cleaned as one batch."""
    raw = _raw(spark, tables_dir)
    if landing_dt is not None:
        raw = tables.raw_day(raw, landing_dt)
    return clean.clean_transactions(raw)


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts and totals per country and payment method over all clean transactions."""
    return metrics.daily_metrics(clean.clean_transactions(_raw(spark, tables_dir)))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily 50th, 95th and 99th amount percentiles of clean transactions."""
    return metrics.approx_amount_quantiles(clean.clean_transactions(_raw(spark, tables_dir)))


def approx_daily_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per event day among clean transactions."""
    return metrics.approx_daily_customers(clean.clean_transactions(_raw(spark, tables_dir)))


# --- raw zone audits --------------------------------------------------------------------


def raw_day_scan(spark: SparkSession, tables_dir: str, landing_dt: str | None = None) -> DataFrame:
    """All raw rows of one landing day (default: the latest)."""
    raw = _raw(spark, tables_dir)
    day = landing_dt or latest_landing_day(raw)
    return tables.raw_day_scan(raw, day)


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed, surviving and distinct per landing day and source."""
    return audit.source_reconciliation(_raw(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per event day and landing day, with the lag in days."""
    return audit.late_arrivals(_raw(spark, tables_dir))


def duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids landed more than once, with their copies and versions."""
    return audit.duplicate_conflicts(_raw(spark, tables_dir))


def export_partitioned_history(
    spark: SparkSession, tables_dir: str, target: str | None = None, partition_by: tuple[str, ...] = ("payment_method", "dt"), mode: str = "append"
) -> DataFrame:
    """All clean transactions, exported as Parquet in folders by the given columns and read back."""
    rows, target = clean.clean_transactions(_raw(spark, tables_dir)), target or f"{shared_work_dir(spark)}/export"
    export_partitioned(rows, target, partition_by, mode)
    return read_export(spark, target, rows.schema)


def source_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and day: the fields that arrive, the types of their values, and record fields that are missing."""
    return schema_drift.source_schema_drift(_pulls(spark, tables_dir), _lines(spark, tables_dir), _messages(spark, tables_dir))


# --- contracts --------------------------------------------------------------------------


def expect_row_count(spark: SparkSession, tables_dir: str, min_rows: int | None = 1, max_rows: int | None = None) -> DataFrame:
    """Clean row count of each landing day's batch against inclusive bounds."""
    raw = _raw(spark, tables_dir)
    report = contracts.contract_report(
        publication.clean_batches(raw),
        [contracts.row_count_between(min_rows, max_rows)],
        ["landing_dt"],
        groups=publication.batch_days(raw),
    )
    return report.select("landing_dt", F.col("observed").alias("row_count"), "passed")


def expect_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per record field and landing day in the raw zone."""
    return audit.null_counts(_raw(spark, tables_dir))


def _single_check(raw: DataFrame, expectation: contracts.Expectation) -> DataFrame:
    report = contracts.contract_report(
        publication.clean_batches(raw), [expectation], ["landing_dt"], groups=publication.batch_days(raw)
    )
    return report.select("landing_dt", F.col("observed").alias("violations"), "passed")


def expect_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currencies outside USD, EUR, GBP, JPY per landing day's clean batch."""
    return _single_check(_raw(spark, tables_dir), contracts.in_set("currency", ALLOWED_CURRENCIES))


def expect_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts outside [0.01, 999999] per landing day's clean batch."""
    return _single_check(_raw(spark, tables_dir), contracts.between("amount", AMOUNT_MIN, AMOUNT_MAX))


def transaction_contract(spark: SparkSession, tables_dir: str, landing_dt: str | None = None, gate: bool = False) -> DataFrame:
    """The contract report of one landing day's clean batch (default: the latest day).

    With ``gate`` a broken contract raises one error that names every failed expectation.
    """
    raw = _raw(spark, tables_dir)
    day = landing_dt or latest_landing_day(raw)
    batch = clean.clean_transactions(tables.raw_day(raw, day))
    report = contracts.contract_report(batch, contracts.transaction_contract()).select(*contracts.REPORT_COLUMNS)
    if gate:
        contracts.enforce(report)
    return report


def contract_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction contract's report for every landing day at once."""
    return publication.contract_by_batch(_raw(spark, tables_dir))


# --- batch ingestion --------------------------------------------------------------------


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return tables.read_table(spark, tables_dir, "file_lines")


def _pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return tables.read_table(spark, tables_dir, "rest_pulls")


def required_fields_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required keys missing from each JSON-lines object."""
    return files.required_fields_check(_lines(spark, tables_dir))


def coerce_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON-lines objects with all keys, coerced to the record types."""
    return files.coerce_records(_lines(spark, tables_dir))


def jsonl_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted JSON-lines records of every batch file."""
    return files.jsonl_source(_lines(spark, tables_dir))


def csv_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted CSV records of every batch file, columns matched by header name."""
    return files.csv_source(_lines(spark, tables_dir))


def file_union(spark: SparkSession, tables_dir: str, landing_dt: str | None = None) -> DataFrame:
    """Accepted CSV and JSON-lines records of one landing day (default: the latest)."""
    lines = _lines(spark, tables_dir)
    day = landing_dt or latest_landing_day(lines)
    return files.file_union(lines, day)


def envelope_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object elements of every successful REST body."""
    return rest.envelope_unwrap(_pulls(spark, tables_dir))


def rest_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted, coerced records of every successful REST response."""
    return rest.rest_source(_pulls(spark, tables_dir))


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected pull, element and file line with its reason."""
    return rest.rest_rejects(_pulls(spark, tables_dir)).unionByName(files.file_rejects(_lines(spark, tables_dir)))


def _lake(spark: SparkSession, work_dir: str | None):

    return LakePaths.under(work_dir or shared_work_dir(spark))


def land_batch_files(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land all accepted file records in a raw zone and read them back."""
    lake = _lake(spark, work_dir)
    ingest.land_batch_files(spark, _lines(spark, tables_dir), lake)
    return ingest.landed(spark, lake, "files")


def land_rest_pulls(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land all accepted REST records in a raw zone and read them back."""
    lake = _lake(spark, work_dir)
    ingest.land_rest_pulls(spark, _pulls(spark, tables_dir), lake)
    return ingest.landed(spark, lake, "api")


# --- processed table, metrics and the model ---------------------------------------------


def _processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed rows derived from the raw table: what the daily runs publish."""
    return publication.published_rows(_raw(spark, tables_dir))


def _latest_processed(spark: SparkSession, tables_dir: str, dt: str | None) -> tuple[DataFrame, str]:
    """The processed rows of one event day (default: the latest with rows), and the day."""
    raw = _raw(spark, tables_dir)
    day = dt or publication.latest_day(raw)
    return publication.published_on(raw, [day]), day


def processed_day_scan(spark: SparkSession, tables_dir: str, dt: str | None = None) -> DataFrame:
    """Processed rows of one event day (default: the latest event day with rows)."""
    processed, day = _latest_processed(spark, tables_dir, dt)
    rows = tables.processed_day_scan(processed, day)
    return rows.select(*RECORD_FIELDS, "event_ts", "dt", "landing_dt")


def refresh_daily_metrics(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rewrite the daily metrics of the whole processed history, each transaction once per event day."""
    lake = _lake(spark, work_dir)
    write_daily_metrics(_processed(spark, tables_dir), lake.metrics)
    return spark.read.parquet(lake.metrics).select(*METRIC_KEYS, "txn_count", "total_amount", "avg_amount", "total_items")


def metrics_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily metrics that each landing day added or restated, with their values after it."""
    return revisions.metrics_revisions(_processed(spark, tables_dir))


def label_balance_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows and high-value labels per event day, and whether the day can be trained on."""
    rows = M.threshold_label(day_training_set(_processed(spark, tables_dir), None))
    agg = rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("train_rows"), F.sum("is_high_value").cast("bigint").alias("positives")
    )
    trainable = (F.col("positives") > 0) & (F.col("positives") < F.col("train_rows"))
    return agg.select("dt", "train_rows", "positives", trainable.alias("trainable"))


def _with_both_classes(processed: DataFrame) -> DataFrame:
    """The event days whose training rows hold both classes."""
    rows = M.threshold_label(day_training_set(processed, None))
    agg = rows.groupBy("dt").agg(F.count(F.lit(1)).alias("n"), F.sum("is_high_value").alias("p"))
    return agg.where((F.col("p") > 0) & (F.col("p") < F.col("n"))).select("dt")


def _training_day(spark: SparkSession, tables_dir: str, dt: str | None) -> tuple[DataFrame, str]:
    """The processed rows of one event day (default: the latest that holds both classes), and the day."""
    raw = _raw(spark, tables_dir)
    day = dt or publication.latest_day(raw, _with_both_classes)
    if day is None:
        raise ValueError("no event day holds both classes")
    return publication.published_on(raw, [day]), day


def threshold_label(spark: SparkSession, tables_dir: str, dt: str | None = None, threshold: float = 200.0) -> DataFrame:
    """Training rows of one event day with the high-value label."""
    processed, day = _training_day(spark, tables_dir, dt)
    rows = M.threshold_label(day_training_set(processed, day), threshold)
    return rows.select("transaction_id", "amount", "item_count", "payment_method", "country", "is_high_value")


def scale_numeric_features(spark: SparkSession, tables_dir: str, dt: str | None = None) -> DataFrame:
    """Population standard deviation of each numeric feature on the training day."""
    processed, day = _training_day(spark, tables_dir, dt)
    return numeric_scales(day_training_set(processed, day))


def one_hot_categories(spark: SparkSession, tables_dir: str, dt: str | None = None) -> DataFrame:
    """The one-hot slots learned per categorical feature on the training day."""
    processed, day = _training_day(spark, tables_dir, dt)
    return category_slots(day_training_set(processed, day)).select("column_name", "category", "slot")


def assemble_features(spark: SparkSession, tables_dir: str, dt: str | None = None) -> DataFrame:
    """Each training row's feature vector on the training day."""
    processed, day = _training_day(spark, tables_dir, dt)
    train = day_training_set(processed, day)
    spec = M.learn_features(train)
    return M.assemble_features(train, spec)


def fit_logistic_model(spark: SparkSession, tables_dir: str, dt: str | None = None) -> DataFrame:
    """The fitted classifier's intercept and weights for the training day."""
    processed, day = _training_day(spark, tables_dir, dt)
    model, _ = fit_day(processed, day)
    return term_rows(spark, model)


def train_on_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classifier fitted on every event day's training rows together."""
    model, _ = fit_day(_processed(spark, tables_dir), None)
    return term_rows(spark, model)


def train_high_value_model(spark: SparkSession, tables_dir: str, dt: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Train on the chosen day (default: the run log's day) and save the model; its metadata row."""
    if dt is None:
        # The run log records landing days; when its day has no trainable event
        # rows, train on the latest event day that holds both classes.
        markers = tables.read_table(spark, tables_dir, "run_markers")
        chosen = P.choose_run_day(markers).first()["run_dt"]
        if not _with_both_classes(publication.published_on(_raw(spark, tables_dir), [chosen])).isEmpty():
            dt = chosen
    processed, dt = _training_day(spark, tables_dir, dt)
    lake = _lake(spark, work_dir)
    return P.train_high_value_model(spark, processed, lake.models, dt)


def choose_run_day(spark: SparkSession, tables_dir: str, dt: str | None = None) -> DataFrame:
    """The day to train or score: given, else the last recorded run's day, else today."""
    configure_session(spark)
    return choose_day(tables.read_table(spark, tables_dir, "run_markers"), dt)


def load_latest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently trained saved model's metadata, or that none is loaded."""
    configure_session(spark)
    return load_latest_model_report(tables.read_table(spark, tables_dir, "model_meta"))


def score_processed_day(spark: SparkSession, tables_dir: str, dt: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Score one event day (default: the latest) with the latest model and store the predictions."""
    processed, day = _latest_processed(spark, tables_dir, dt)
    meta = tables.read_table(spark, tables_dir, "model_meta")
    return score_days(processed, meta, _lake(spark, work_dir).predictions, day)


def score_all_processed_days(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rescore every processed event day with the latest model, replacing each day's predictions."""
    meta = tables.read_table(spark, tables_dir, "model_meta")
    return score_days(_processed(spark, tables_dir), meta, _lake(spark, work_dir).predictions, None)


def score_request_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every scoring request with the latest model; invalid ones get a reason."""
    configure_session(spark)
    model = require_model(tables.read_table(spark, tables_dir, "model_meta"))
    return score_requests(tables.read_table(spark, tables_dir, "score_requests"), model)


def request_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and feature: how far the scored requests are from the latest model's training rows, 0 to 1."""
    raw, meta = _raw(spark, tables_dir), tables.read_table(spark, tables_dir, "model_meta")
    day = require_model(meta).model_dt
    requests = tables.read_table(spark, tables_dir, "score_requests").where(M.request_reject_reason().isNull()).withColumn("day", utc_day("received_at"))
    return drift.request_drift(requests, day_training_set(publication.published_on(raw, [day]), day), shared_work_dir(spark))


def publish_transactions(spark: SparkSession, tables_dir: str, dt: str | None = None) -> DataFrame:
    """One unkeyed JSON message per processed row of an event day (default: the latest)."""
    processed, day = _latest_processed(spark, tables_dir, dt)
    return encode_records(tables.processed_day_scan(processed, day))


def compare_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved model tested on the processed event days after its own."""
    saved = tables.read_table(spark, tables_dir, "model_meta").collect()  # one row per model
    models = [(m.model_id, M.model_from_row(m), m.threshold_amount) for m in saved]
    return M.compare_models(day_training_set(_processed(spark, tables_dir), None), models, shared_work_dir(spark))


def train_without_amount(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """High-value scores of all training rows by a model that never sees the amount, read back from where it was saved."""
    settings = M.TrainingSettings(numeric=("item_count",), categorical=("payment_method", "country", "currency"))
    lake, folder = _lake(spark, work_dir), f"{shared_work_dir(spark)}/processed"
    _processed(spark, tables_dir).write.parquet(folder)  # read for training, for the latest day and for scoring
    processed = spark.read.parquet(folder)
    P.train_high_value_model(spark, processed, lake.models, None, settings)
    return P.score_labelled(processed, M.latest_model_row(P.read_model_registry(spark, lake.models)).first())


def train_on_customer_history(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """High-value scores of all payments by a saved model that knows the customer's earlier payments, not the amount."""
    work = work_dir or shared_work_dir(spark)
    return P.train_on_customer_history(spark, _processed(spark, tables_dir), LakePaths.under(work).models, f"{work}/payments_with_history")


def train_with_customers(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per customer: payments, high-value ones, how many the model expects, and how much being this customer changes the odds."""
    settings = M.TrainingSettings(numeric=("item_count",), categorical=("payment_method", "country", "customer_id"))
    train, terms = P.train_with_open_sets(_processed(spark, tables_dir), f"{_lake(spark, work_dir).models}/customers", settings)
    customers = score_open_sets(train, terms, settings).groupBy("customer_id").agg(
        F.count("*").alias("payments"), F.sum("is_high_value").cast("bigint").alias("high_value"), F.sum("high_value_score").alias("expected_high_value"),
    )
    weights = terms.where("column_name = 'customer_id'").select(F.col("category").alias("customer_id"), F.exp("weight").alias("odds_ratio"))
    return customers.join(weights, "customer_id")


# --- daily jobs ---------------------------------------------------------------------------


def process_landing_day(spark: SparkSession, tables_dir: str, landing_dt: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Run the daily job for one landing day (default: the latest day whose batch passes).

    Returns the day's snapshot metrics; its outputs land below the work folder.
    """
    raw = _raw(spark, tables_dir)
    landing_dt = landing_dt or publication.latest_published(raw)
    return run_landing_day(spark, raw, landing_dt, _lake(spark, work_dir))


def salvage_failed_days(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Landing days that failed the contract: their good rows, published apart, and the quarantined ones with the checks they fail."""
    return salvage.salvage_failed_days(spark, _raw(spark, tables_dir), _lake(spark, work_dir))


def rebuild_from_sources(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily metrics of a lake rebuilt from all REST, file and topic records, each transaction counted once."""
    work = work_dir or shared_work_dir(spark)
    messages = _messages_stream(spark, tables_dir)
    return salvage.rebuild_from_sources(spark, _pulls(spark, tables_dir), _lines(spark, tables_dir), messages, LakePaths.under(work), f"{work}/checkpoints/rebuild")


def process_all_landing_days(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Backfill every landing day in order and report which days published."""
    return process_landing_days(spark, _raw(spark, tables_dir), _lake(spark, work_dir))


def output_format_choice(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Try each processed-table format name: parquet writes, delta needs its connector, others fail."""
    raw = _raw(spark, tables_dir)
    lake = _lake(spark, work_dir)
    rows = publication.published_rows(raw).withColumn("ingest_ts", F.current_timestamp())
    results = []
    for fmt in ("parquet", "delta", "orc"):
        try:
            write_processed(rows, f"{lake.processed}_{fmt}", fmt)
            results.append((fmt, True, None))
        except (OutputFormatError, RuntimeError) as e:
            results.append((fmt, False, f"{type(e).__name__}: {e}"))
    return spark.createDataFrame(results, "format string, written boolean, error string")


# --- streams ------------------------------------------------------------------------------


def _messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:

    configure_session(spark)
    return table_stream(spark, tables_dir, "stream_messages")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure_session(spark)
    return tables.read_table(spark, tables_dir, "stream_messages")


def stream_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages redelivered with the same value at another offset, with their original."""
    return decode.stream_redeliveries(_messages(spark, tables_dir))


def stream_event_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: streamed records, late ones and the largest lag."""
    return decode.stream_event_lag(_messages(spark, tables_dir))


def stream_late_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event days whose results change on a later arrival day, with the number of changed transactions."""
    return decode.stream_late_restatement(_messages(spark, tables_dir))


def stream_flush_replay(spark: SparkSession, tables_dir: str, max_records: int = flushes.MAX_RECORDS, max_seconds: float = flushes.MAX_SECONDS) -> DataFrame:
    """What each flush of the topic's records would land under these limits, and what would cause it."""
    return flushes.replay_flushes(decode.record_messages(_messages(spark, tables_dir)), max_records, max_seconds)


def daily_end_to_end(spark: SparkSession, tables_dir: str, landing_dt: str | None = None, work_dir: str | None = None) -> DataFrame:
    """The whole daily run: land REST and file batches and the topic's records,
    process the landing days (one day, or every pending day), train and score;
    returns the stored predictions of the scored day.
    """
    pulls = _pulls(spark, tables_dir)
    lines = _lines(spark, tables_dir)
    stream_landed = _raw(spark, tables_dir).where(F.col("source") == "kafka")
    return daily_run(spark, pulls, lines, stream_landed, _lake(spark, work_dir), landing_dt)


def model_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: the latest model's mean score and decision rate next to the day's label rate.

    A widening gap between the decision rate and the share of rows at or above
    the label threshold shows when the saved model no longer fits the data.
    """
    meta = tables.read_table(spark, tables_dir, "model_meta")
    scored = M.threshold_label(score_days(_processed(spark, tables_dir), meta, None, None))
    agg = scored.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("high_value_score").alias("mean_score"),
        F.avg("pred_is_high_value").alias("decision_rate"),
        F.avg("is_high_value").alias("label_rate"),
    )
    return agg.select("dt", "rows", "mean_score", "decision_rate", "label_rate",
                      (F.col("decision_rate") - F.col("label_rate")).alias("rate_gap"))
