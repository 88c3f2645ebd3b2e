"""The classifier over open sets of categories, such as one weight per customer.

The column with the most categories never leaves the executors.  Given all other
weights, the best weight of one of its categories depends on that category's rows
alone, so each task finds it for the categories that it holds.  What remains is a small
problem in the other weights, which Newton's method solves in a few passes.

If the other columns have very many categories as well, MLlib's solver fits all weights
at once; the driver then holds one number per category, never the categories themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.operators.model import TrainingDataError, TrainingSettings, require_both_classes, solver

TERMS_SCHEMA = "column_name string, category string, scale double, weight double"
#: The most weights that Newton's method solves for on the driver.
SMALL = 200
#: Features that a task holds at once, at most some times that many for a very frequent category.
TASK_CELLS = 1 << 22


def fit_open_sets(train: DataFrame, settings: TrainingSettings, folder: str) -> DataFrame:
    """Fit the objective of ``model.fit_logistic`` on labelled rows; returns the terms as a table.

    Numeric terms have a scale, categorical ones a category; the intercept has neither, nor
    a column name.  ``folder`` takes the numbered categories.
    """
    missing = {*settings.numeric, *settings.categorical, settings.label} - set(train.columns)
    if missing:
        raise TrainingDataError(f"no such feature column(s): {sorted(missing)}")
    numbers, texts = list(settings.numeric), list(settings.categorical)
    stats = train.agg(F.count("*"), F.sum(settings.label), *[F.stddev_pop(c) for c in numbers]).first()
    require_both_classes(stats[0], stats[1])
    scales = {c: s or 1.0 for c, s in zip(numbers, stats[2:])}

    rows = train.groupBy(*numbers, *texts, F.col(settings.label).cast("double").alias("label")).agg(F.count("*").cast("double").alias("rows"))
    rows = rows.select("label", "rows", *[(F.col(c) / scales[c]).alias(f"n_{c}") for c in numbers], *texts)
    sizes = dict(zip(texts, train.agg(*[F.count_distinct(c) for c in texts]).first())) if texts else {}
    own = max(texts, key=sizes.get, default=None)
    if own and 1 + len(numbers) + sum(sizes.values()) - sizes[own] <= SMALL:
        return _fit_by_category(rows, numbers, scales, texts, own, folder)
    return _fit_at_once(train, rows, stats[0], numbers, scales, texts, folder)


def _fit_by_category(rows: DataFrame, numbers: list[str], scales: dict[str, float], texts: list[str], own: str, folder: str) -> DataFrame:
    """Fit with the weights of column ``own`` found where its rows are."""
    spark, others = rows.sparkSession, [c for c in texts if c != own]
    categories = {c: [r[0] for r in rows.select(c).where(F.col(c).isNotNull()).distinct().orderBy(c).collect()] for c in others}
    firsts = dict(zip(others, np.cumsum([1 + len(numbers), *(len(categories[c]) for c in others)]).tolist()))
    width = 1 + len(numbers) + sum(map(len, categories.values()))

    def parts(batches):
        """The task's features (the first is 1), labels, row counts, and each row's category (-1: none) with all categories."""
        table = pa.Table.from_batches(batches)
        x = np.zeros((len(table), width))
        x[:, 0] = 1
        for i, c in enumerate(numbers):
            x[:, 1 + i] = table.column(f"n_{c}").to_numpy()
        for c in others:
            place = pc.index_in(table.column(c), pa.array(categories[c], pa.string()))
            known = np.flatnonzero(place.is_valid().to_numpy())
            x[known, firsts[c] + place.drop_null().to_numpy()] = 1
        names = pc.unique(table.column(own)).drop_null()
        of = pc.fill_null(pc.index_in(table.column(own), names), -1).to_numpy()
        return x, table.column("label").to_numpy(), table.column("rows").to_numpy(), of, names

    def chance(z):
        return 0.5 + 0.5 * np.tanh(z / 2)

    def best(z, y, n, of, size):
        """Each category's best weight: the zero of weight + expected - observed, which grows with the weight."""
        has = of >= 0
        z, y, n, of = z[has], y[has], n[has], of[has]
        total = lambda values: np.bincount(of, values, size)
        low, high, weight = -total(n * (1 - y)), total(n * y), np.zeros(size)
        for _ in range(200):
            p = chance(z + weight[of])
            over = weight + total(n * (p - y))
            low, high = np.where(over < 0, weight, low), np.where(over > 0, weight, high)
            new = weight - over / (1 + total(n * p * (1 - p)))
            new = np.where((new < low) | (new > high), (low + high) / 2, new)
            if (np.abs(new - weight) <= 1e-13 * (1 + np.abs(weight))).all():
                break
            weight = new
        return weight

    def slopes(weights):
        def add_up(batches):
            """This task's share of the objective, its gradient and its second derivatives, one number per place."""
            if not (batches := list(batches)):
                return
            x, y, n, of, names = parts(batches)
            z = x @ weights
            own_weights = best(z, y, n, of, len(names))
            z = z + np.append(own_weights, 0.0)[of]  # -1 is the last one
            p = chance(z)
            bend = n * p * (1 - p)
            loss = (n * (np.logaddexp(0, z) - y * z)).sum() + (own_weights**2).sum() / 2
            # As the other weights move, each category's own weight follows.
            shared = np.stack([np.bincount(of + 1, bend * column, len(names) + 1)[1:] for column in x.T], axis=1)
            follows = shared / np.sqrt(1 + np.bincount(of + 1, bend, len(names) + 1)[1:])[:, None]
            curve = x.T @ (bend[:, None] * x) - follows.T @ follows
            out = np.concatenate([[loss], x.T @ (n * (p - y)), curve.ravel()])
            yield pa.record_batch([pa.array(np.arange(len(out))), pa.array(out)], ["place", "value"])

        sums = held.mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
        out = np.zeros(1 + width + width**2)
        for place, value in sums:
            out[place] = value
        pull = np.append(0.0, weights[1:])  # the intercept is free
        return out[0] + pull @ pull / 2, out[1 : 1 + width] + pull, out[1 + width :].reshape(width, width) + np.diag(np.append(0.0, np.ones(width - 1)))

    session_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = rows.persist(StorageLevel.MEMORY_AND_DISK)
    spread = max(session_parts, held.count() * width // TASK_CELLS + 1)
    source, held = held, held.repartition(spread, own).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weights = np.zeros(width)
        loss, slope, curve = slopes(weights)
        for _ in range(100):
            step = np.linalg.solve(curve, slope)
            if not np.isfinite(step).all():
                raise TrainingDataError("training rows hold a missing or non-finite numeric feature")
            if np.abs(step).max() < 1e-9:
                break
            following = slopes(weights - step)
            while following[0] > loss + 1e-9 * abs(loss) and np.abs(step).max() >= 1e-9:
                step = step / 2
                following = slopes(weights - step)
            weights, (loss, slope, curve) = weights - step, following

        def name(batches):
            if not (batches := list(batches)):
                return
            x, y, n, of, names = parts(batches)
            yield pa.record_batch([names.cast(pa.string()), pa.array(best(x @ weights, y, n, of, len(names)))], ["category", "weight"])

        held.mapInArrow(name, "category string, weight double").write.parquet(f"{folder}/{own}")
    finally:
        held.unpersist()
        source.unpersist()
    known = [(None, None, None, float(weights[0])), *((c, None, float(scales[c]), float(w)) for c, w in zip(numbers, weights[1:]))]
    known += [(c, value, None, float(weights[firsts[c] + i])) for c in others for i, value in enumerate(categories[c])]
    found = spark.read.parquet(f"{folder}/{own}").select(F.lit(own), "category", F.lit(None).cast("double"), "weight")
    return spark.createDataFrame(known, TERMS_SCHEMA).union(found)


def _fit_at_once(
    train: DataFrame, rows: DataFrame, size: int, numbers: list[str], scales: dict[str, float], texts: list[str], folder: str
) -> DataFrame:
    """Fit all weights with MLlib's solver.  One task sorts a column's distinct categories to number them."""
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler

    spark = train.sparkSession
    for c in texts:
        place = (F.row_number().over(Window.orderBy("category")) - 1).alias("place")
        train.select(F.col(c).alias("category")).where("category is not null").distinct().select("category", place).write.parquet(f"{folder}/{c}")
        slots = spark.read.parquet(f"{folder}/{c}").toDF("_category", f"s_{c}")
        rows = rows.join(slots, F.col(c) == F.col("_category"), "left").drop("_category", c)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A row without a category gets the slot that "keep" adds at the end, which is left out again.
        encoder = OneHotEncoder(inputCols=[f"s_{c}" for c in texts], outputCols=[f"v_{c}" for c in texts], handleInvalid="keep", dropLast=True)
        filled = rows.fillna({f"s_{c}": 2**31 - 1 for c in texts})
        encoded = encoder.fit(rows.dropna()).transform(filled)
        data = VectorAssembler(inputCols=[*[f"n_{c}" for c in numbers], *[f"v_{c}" for c in texts]], outputCol="features").transform(encoded)
        fitted = solver(size).fit(data.select("features", "label", "rows"))
    finally:
        rows.unpersist()

    weights = fitted.coefficients.toArray()
    known = [(None, None, None, float(fitted.intercept)), *((c, None, float(scales[c]), float(w)) for c, w in zip(numbers, weights))]
    terms, at = spark.createDataFrame(known, TERMS_SCHEMA), len(numbers)
    for c in texts:
        slots = spark.read.parquet(f"{folder}/{c}")
        count = slots.count()
        found = spark.createDataFrame(pa.table({"place": np.arange(count), "weight": weights[at : at + count]}))
        terms = terms.union(slots.join(found, "place").select(F.lit(c), "category", F.lit(None).cast("double"), "weight"))
        at += count
    return terms


def score_open_sets(rows: DataFrame, terms: DataFrame, settings: TrainingSettings) -> DataFrame:
    """Add ``high_value_score``; a category without a term adds nothing."""
    given = terms.where("category is null").collect()  # the intercept and one term per numeric column
    z = F.lit(next(t.weight for t in given if t.column_name is None))
    for t in given:
        z = z + F.col(t.column_name) * t.weight / t.scale if t.column_name else z
    out = rows.withColumn("_z", z)
    for c in settings.categorical:
        of_column = terms.where((F.col("column_name") == c) & F.col("category").isNotNull()).select(F.col("category").alias("_category"), F.col("weight").alias("_weight"))
        out = out.join(of_column, F.col(c) == F.col("_category"), "left").withColumn("_z", F.col("_z") + F.coalesce("_weight", F.lit(0.0))).drop("_category", "_weight")
    return out.withColumn("high_value_score", 1 / (1 + F.exp(-F.col("_z")))).drop("_z")
