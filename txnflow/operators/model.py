"""The high-value classifier: labels, features, fitting and scoring.

Features are the numeric columns divided by their population standard deviation
(no centring; a constant column keeps scale 1) followed by one 0/1 indicator per
category seen in training, categories in ascending code-point order.  A value
not seen in training sets no indicator.  The fit is an L2-regularised logistic
regression, ``sum(log loss) + ||w||^2 / 2`` with an unpenalised intercept, solved
by MLlib over the distributed rows.  A fitted model is a list of terms
(column, category, scale, weight) plus an intercept, so scoring is one built-in
expression per row: no Python runs per row and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnflow.functions.time import parse_instant
from txnflow.schema import (
    CATEGORICAL_FEATURES,
    DECISION_CUTOFF,
    HIGH_VALUE_THRESHOLD,
    LABEL_COLUMN,
    NUMERIC_FEATURES,
)

TERM_TYPE = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)


class TrainingDataError(ValueError):
    """Raised when a training set is empty, has one class, lacks a configured column, or holds non-finite values."""


@dataclass(frozen=True)
class TrainingSettings:
    """What a model learns from and what it predicts: that the amount reaches the threshold."""

    numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)
    categorical: tuple[str, ...] = tuple(CATEGORICAL_FEATURES)
    label: str = LABEL_COLUMN
    threshold: float = HIGH_VALUE_THRESHOLD


@dataclass
class FeatureSpec:
    """Learned feature layout: numeric scales, then categories per categorical column."""

    numeric: list[str]
    categorical: list[str]
    scales: dict[str, float]
    categories: dict[str, list[str]]
    rows: int = 0
    positives: int = 0

    def width(self) -> int:
        return len(self.numeric) + sum(len(v) for v in self.categories.values())


@dataclass
class LinearModel:
    """A fitted (or loaded) logistic model as an intercept and terms."""

    intercept: float
    terms: list[dict] = field(default_factory=list)
    model_dt: str | None = None
    fitted: object | None = None


def threshold_label(
    df: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD, amount: str = "amount", label: str = LABEL_COLUMN
) -> DataFrame:
    """Add the label: 1 when the amount reaches the threshold (``>=``), else 0."""
    return df.withColumn(label, (F.col(amount) >= F.lit(threshold)).cast("int"))


def numeric_scales(train: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Per numeric column, its population standard deviation over the rows; 1.0 when it is 0."""
    agg = train.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(numeric)])
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.when(F.col(f"_s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"_s{i}")).alias("scale"),
        )
        for i, c in enumerate(numeric)
    ]
    return agg.select(F.inline(F.array(*entries)))


def category_slots(train: DataFrame, categorical: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Every distinct value of each categorical column with its 0-based slot in code-point order.

    Values are exact (case and spaces matter); nulls are not categories.
    """
    pairs = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("category")) for c in categorical]))
    ).select("col.*")
    distinct = pairs.where(F.col("category").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("category")
    return distinct.withColumn("slot", (F.row_number().over(w) - 1).cast("int"))


def learn_features(
    train: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    label: str | None = None,
) -> FeatureSpec:
    """Learn scales and category lists from the training rows (two small aggregates).

    The category lists are the model's vocabulary and come to the driver, as any
    one-hot encoder's do; they are bounded by the distinct values of the columns.
    """
    stats = [F.count(F.lit(1)).alias("_n")]
    stats += [F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(numeric)]
    stats += [F.count_if(F.isnan(F.col(c).cast("double")) | (F.abs(F.col(c)) == float("inf"))).alias(f"_bad{i}")
              for i, c in enumerate(numeric)]
    if label is not None:
        stats.append(F.sum(F.col(label)).alias("_pos"))
    row = train.agg(*stats).collect()[0]
    if any(row[f"_bad{i}"] for i in range(len(numeric))):
        raise TrainingDataError("training rows hold a non-finite numeric feature")
    scales = {}
    for i, c in enumerate(numeric):
        s = row[f"_s{i}"]
        scales[c] = 1.0 if (s is None or s == 0) else float(s)
    slots = category_slots(train, categorical).orderBy("column_name", "slot").collect()
    categories = {c: [] for c in categorical}
    for r in slots:
        categories[r["column_name"]].append(r["category"])
    positives = int(row["_pos"] or 0) if label is not None else 0
    return FeatureSpec(list(numeric), list(categorical), scales, categories, int(row["_n"]), positives)


def feature_columns(spec: FeatureSpec) -> list[Column]:
    """The feature expressions in order: scaled numerics, then one-hot indicators."""
    cols = [F.col(c).cast("double") / F.lit(spec.scales[c]) for c in spec.numeric]
    for c in spec.categorical:
        for value in spec.categories[c]:
            cols.append(F.coalesce((F.col(c) == F.lit(value)).cast("double"), F.lit(0.0)))
    return cols


def assemble_features(train: DataFrame, spec: FeatureSpec, id_col: str = "transaction_id") -> DataFrame:
    """Each row's feature vector as an array of doubles, in the order of :func:`feature_columns`."""
    return train.select(id_col, F.array(*feature_columns(spec)).alias("features"))


def require_both_classes(rows: int, positives: int) -> None:
    if rows == 0:
        raise TrainingDataError("the training set is empty")
    if positives in (0, rows):
        raise TrainingDataError("the training set holds a single class")


def solver(rows: int, max_iter: int = 500, tol: float = 1e-12):
    """MLlib's logistic regression for ``features``, ``label`` and ``rows`` (how often a row occurs), as :func:`fit_logistic` needs it."""
    from pyspark.ml.classification import LogisticRegression

    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="rows",
        maxIter=max_iter,
        tol=tol,
        regParam=1.0 / rows,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        family="binomial",
    )


def fit_logistic(
    train: DataFrame,
    spec: FeatureSpec,
    label: str = LABEL_COLUMN,
    max_iter: int = 500,
    tol: float = 1e-12,
) -> LinearModel:
    """Fit ``sum(log loss) + ||w||^2 / 2`` with an unpenalised intercept.

    MLlib minimises ``mean(log loss) + regParam * ||w||^2 / 2``; dividing the
    objective by the row count gives ``regParam = 1 / n``.  Standardisation is off
    so the penalty applies to the weights of the features as given.  Rows with equal
    features and label go in once, with their number as weight: each of the solver's many
    passes reads as many rows as there are different ones.
    """
    from pyspark.ml.functions import array_to_vector

    require_both_classes(spec.rows, spec.positives)
    different = train.groupBy(*spec.numeric, *spec.categorical, F.col(label).cast("double").alias("_label")).agg(F.count(F.lit(1)).cast("double").alias("_rows"))
    data = different.select(array_to_vector(F.array(*feature_columns(spec))).alias("features"), F.col("_label").alias("label"), F.col("_rows").alias("rows"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = solver(spec.rows, max_iter, tol).fit(data)
    finally:
        data.unpersist()
    weights = [float(w) for w in fitted.coefficients.toArray()]
    model = LinearModel(float(fitted.intercept), model_terms(spec, weights))
    model.fitted = fitted
    return model


def model_terms(spec: FeatureSpec, weights: Sequence[float]) -> list[dict]:
    """Pair weights with their terms: numeric (with scale) first, then categories in slot order."""
    terms = []
    i = 0
    for c in spec.numeric:
        terms.append({"column_name": c, "category": None, "scale": spec.scales[c], "weight": weights[i]})
        i += 1
    for c in spec.categorical:
        for value in spec.categories[c]:
            terms.append({"column_name": c, "category": value, "scale": None, "weight": weights[i]})
            i += 1
    return terms


def term_rows(spark, model: LinearModel) -> DataFrame:
    """The model as rows: term 0 is the intercept, then one row per term."""
    rows = [(0, None, None, model.intercept)]
    for i, t in enumerate(model.terms, start=1):
        rows.append((i, t["column_name"], t["category"], t["weight"]))
    return spark.createDataFrame(rows, "term_no int, column_name string, category string, weight double")


def latest_model_row(model_meta: DataFrame) -> DataFrame:
    """The model row with the latest ``trained_at`` (compared as instants), as a one-row frame."""
    tie = F.col("model_id") if "model_id" in model_meta.columns else F.col("model_dt")
    ranked = model_meta.select(
        F.max_by(F.struct(*model_meta.columns), F.struct(parse_instant("trained_at"), tie)).alias("m")
    )
    return ranked.select("m.*")


def load_latest_model(model_meta: DataFrame) -> LinearModel | None:
    """Bring the latest model's terms to the driver (one bounded row); None when there is none."""
    row = latest_model_row(model_meta).collect()[0]
    if row["trained_at"] is None:
        return None
    return model_from_row(row)


def model_from_row(row: Row) -> LinearModel:
    terms = [t.asDict() for t in row["terms"]]
    return LinearModel(float(row["intercept"]), terms, row["model_dt"])


def margin(model: LinearModel) -> Column:
    """``intercept + sum(weight * value / scale) + sum(weight of the matching category)``.

    Categorical terms of a column become one literal map looked up by the row's
    value; an unmatched or null value adds 0.
    """
    z = F.lit(model.intercept)
    by_column: dict[str, list] = {}
    for t in model.terms:
        if t["category"] is None:
            z = z + F.lit(t["weight"]) * F.col(t["column_name"]).cast("double") / F.lit(t["scale"])
        else:
            by_column.setdefault(t["column_name"], []).extend([F.lit(t["category"]), F.lit(float(t["weight"]))])
    for c, kv in by_column.items():
        z = z + F.coalesce(F.try_element_at(F.create_map(*kv), F.col(c)), F.lit(0.0))
    return z


def score_columns(model: LinearModel, cutoff: float = DECISION_CUTOFF) -> dict[str, Column]:
    """``high_value_score`` (the class-1 probability) and ``pred_is_high_value`` (score >= cutoff)."""
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin(model)))
    return {
        "high_value_score": score,
        "pred_is_high_value": (score >= F.lit(cutoff)).cast("int"),
    }


def score(df: DataFrame, model: LinearModel, cutoff: float = DECISION_CUTOFF) -> DataFrame:
    """Add the score and the decision to every row."""
    cols = score_columns(model, cutoff)
    return df.withColumn("high_value_score", cols["high_value_score"]).withColumn(
        "pred_is_high_value", (F.col("high_value_score") >= F.lit(cutoff)).cast("int")
    )


def request_reject_reason(
    amount: str = "amount", items: str = "item_count", features: Sequence[str] = ("amount", "item_count", "payment_method", "country")
) -> Column:
    """Why a scoring request cannot be scored, checked in order; null when it can."""
    missing = F.lit(False)
    for c in features:
        missing = missing | F.col(c).isNull()
    a = F.col(amount)
    return (
        F.when(missing, F.lit("missing_feature"))
        .when(F.isnan(a) | (F.abs(a) == float("inf")) | (a < 0), F.lit("amount_out_of_range"))
        .when(F.col(items) < 1, F.lit("item_count_out_of_range"))
    )


def score_requests(requests: DataFrame, model: LinearModel, keep: Sequence[str] = ("request_id", "received_at")) -> DataFrame:
    """Score valid requests; invalid ones keep their reason and null outputs."""
    reason = request_reject_reason()
    cols = score_columns(model)
    ok = reason.isNull()
    score_col = F.when(ok, cols["high_value_score"])
    return requests.select(
        *keep,
        score_col.alias("high_value_score"),
        F.when(ok, (score_col >= F.lit(DECISION_CUTOFF)).cast("int")).alias("pred_is_high_value"),
        F.when(ok, F.lit(model.model_dt)).cast("string").alias("model_dt"),
        reason.alias("reject_reason"),
    )


def softplus(x: Column) -> Column:
    """``ln(1 + e**x)`` without overflow: the log loss of a margin."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def compare_models(rows: DataFrame, models: Sequence[tuple[int, LinearModel, float]], folder: str, day: str = "dt", amount: str = "amount") -> DataFrame:
    """Test models, given as (id, model, label threshold), on the rows of the days after each one's own.

    Columns: model_id, test_rows, positives, predicted, hits (both), log_loss and auc.  The
    AUC is the share of (positive, negative) pairs that the margin puts in order, equal
    margins counting half.  Rows are read once for all models and counted per model and
    margin; sorted ranges of these counts are added up with what lies before each.
    ``folder`` takes the counts.
    """
    spark = rows.sparkSession
    tests = []
    for number, model, threshold in models:
        label, z = F.col(amount) >= F.lit(threshold), margin(model)
        test = F.struct(F.lit(number).cast("long").alias("model_id"), z.alias("z"), label.alias("positive"))
        tests.append(F.when(F.col(day) > F.lit(model.model_dt), test))
    known = spark.createDataFrame([(n,) for n, _, _ in models], "model_id long")
    if not tests:
        return known.selectExpr("model_id", *[f"0L AS {c}" for c in ("test_rows", "positives", "predicted", "hits")], "double(NULL) AS log_loss", "double(NULL) AS auc")
    margins = rows.select(F.explode(F.array_compact(F.array(*tests))).alias("t")).select("t.*")
    counts = margins.groupBy("model_id", "z").agg(F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg"))
    counts.repartitionByRange("model_id", "z").withColumn("range", F.spark_partition_id()).write.parquet(f"{folder}/margins")
    counts = spark.read.parquet(f"{folder}/margins")

    before = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = counts.groupBy("model_id", "range").agg(F.sum("neg").alias("n"))
    ranges = ranges.select("model_id", "range", (F.sum("n").over(before.partitionBy("model_id").orderBy("range")) - F.col("n")).alias("lower"))
    inside = F.sum("neg").over(before.partitionBy("model_id", "range").orderBy("z")) - F.col("neg")
    ranked = counts.withColumn("inside", inside).join(ranges, ["model_id", "range"])
    whole = lambda c: c.cast("decimal(18,0)")
    # Twice the pairs in order, so that half a pair is a whole number.
    ordered = F.sum(whole(F.col("pos")) * whole(2 * (F.col("lower") + F.col("inside")) + F.col("neg")))
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z")))
    hit = score >= F.lit(DECISION_CUTOFF)
    loss = F.sum(F.col("pos") * softplus(-F.col("z")) + F.col("neg") * softplus(F.col("z")))
    sums = ranked.groupBy("model_id").agg(
        F.sum(F.col("pos") + F.col("neg")).alias("test_rows"), F.sum("pos").alias("positives"),
        F.sum(F.when(hit, F.col("pos") + F.col("neg")).otherwise(0)).alias("predicted"), F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("hits"),
        loss.alias("loss"), ordered.alias("ordered"),
    )
    negatives = F.col("test_rows") - F.col("positives")
    pairs = 2.0 * F.col("positives").cast("double") * negatives.cast("double")
    return known.join(sums, "model_id", "left").select(
        "model_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("test_rows", "positives", "predicted", "hits")],
        F.try_divide("loss", "test_rows").alias("log_loss"), F.try_divide(F.col("ordered").cast("double"), pairs).alias("auc"),
    )
