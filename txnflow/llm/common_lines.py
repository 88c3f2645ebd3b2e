"""Drop lines that many documents share, with a levelled store of line counts.

Batches of documents arrive one after another.  Each batch's line hashes are
counted and anti-joined with the lines already known to be common; what is left
becomes a new sorted run.  When a level holds FAN_IN runs, they are compacted into
one run of the next level, so a line is rewritten once per level.  Everything
here is DataFrame work; no row leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.session import shared_work_dir

BATCHES = 6
FAN_IN = 3
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column, min_chars: int) -> Column:
    """The hash of a line without blanks at its ends and with A-Z lower-cased; null for a short line."""
    line = F.btrim(line, F.lit(BLANKS))
    # lower() also changes letters beyond A-Z, so it serves pure ASCII only.
    key = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))
    return F.when(F.length(line) >= min_chars, F.xxhash64(key))


class LineRuns:
    """Runs of (key, documents), sorted by key, in levels below one folder."""

    def __init__(self, spark: SparkSession, folder: str, min_documents: int):
        self.spark, self.folder, self.min_documents = spark, folder, min_documents
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        self.written += 1
        run.sortWithinPartitions("key").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def merged(self, paths: list[str]) -> DataFrame:
        """The runs' counts, added up by key."""
        rows = reduce(DataFrame.unionByName, [self.spark.read.schema("key long, documents long").parquet(p) for p in paths])
        return rows.groupBy("key").agg(F.sum("documents").alias("documents"))

    def common(self) -> DataFrame:
        """Keys found in at least ``min_documents`` documents of the batches so far."""
        return self.merged([p for level in self.levels for p in level]).where(F.col("documents") >= self.min_documents).select("key")

    def add(self, keys: DataFrame) -> None:
        """Take in a batch: one row of (keys), an array of line hashes, per document."""
        lines = keys.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
        new = lines.groupBy("key").agg(F.count("*").alias("documents"))
        if self.written:
            new = new.join(self.common(), "key", "left_anti")
        self._write(new, 0)
        for level, runs in enumerate(self.levels):
            if len(runs) >= FAN_IN:
                self._write(self.merged(runs), level + 1)
                self.levels[level] = []


def drop_common_lines(docs: DataFrame, text: str = "text", min_documents: int = 10, min_chars: int = 1, batches: int = BATCHES) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` of the documents.

    Texts are split at \\n; a key is the line without blanks at its ends and with A-Z
    lower-cased, and must have ``min_chars`` characters.  Returns each input row as
    the struct ``document`` with n_lines, n_dropped and kept_text (the other lines,
    joined by \\n).  A null or empty text is one empty line.  Repeated rows count as
    documents of their own.  Keys are 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = shared_work_dir(spark)
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    # What goes depends on a text alone, so texts are matched by two hashes of them.
    body_keys = [F.xxhash64("body").alias("text_key"), F.hash("body").alias("text_check")]
    keyed = docs.select(body.alias("body"))
    keyed = keyed.select(*body_keys, F.transform(F.split("body", "\n", -1), lambda line: line_key(line, min_chars)).alias("keys"))
    keyed.withColumn("batch", F.pmod("text_check", F.lit(batches))).write.partitionBy("batch").parquet(f"{folder}/keys")
    keyed = spark.read.schema("text_key long, text_check int, keys array<long>, batch int").parquet(f"{folder}/keys")

    runs = LineRuns(spark, f"{folder}/runs", min_documents)
    for batch in range(batches):
        runs.add(keyed.where(F.col("batch") == batch))
    # Written out, so that Spark can split the join where one line fills many documents.
    runs.common().write.parquet(f"{folder}/common")
    common = spark.read.schema("key long").parquet(f"{folder}/common")
    lines = keyed.select("text_key", "text_check", F.posexplode("keys").alias("line", "key")).where("key is not null")
    gone = lines.join(common, "key").groupBy("text_key", "text_check").agg(F.collect_set("line").alias("gone"))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), body.alias("body"))
    rows = rows.select("document", *body_keys).join(gone, ["text_key", "text_check"], "left")
    split = F.split(F.coalesce(F.col("document").getField(text).cast("string"), F.lit("")), "\n", -1)
    rows = rows.select("document", "gone", split.alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    kept_lines = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(kept, lambda i: F.get("lines", i)))
    return rows.select(
        "document",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept_lines, "\n").alias("kept_text"),
    )
