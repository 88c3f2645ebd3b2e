"""Turn raw documents into training sequences, in five stages.

Each stage reads what the one before it kept: toxic documents go, then lines that
many documents share, then near copies of a document, then passages that still
repeat; what is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm import common_lines, packing, queries, repeats, simhash, toxicity
from txnflow.session import shared_work_dir
from txnflow.sources.tables import read_table


def _with_text(rows: DataFrame, columns: list[str], changed: str) -> DataFrame:
    """The input's columns, with the kept text and its length where ``changed`` is above 0."""
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    old = {c: F.col("document").getField(c) for c in columns}
    return rows.select(*[F.when(F.col(changed) > 0, new[c]).otherwise(old[c]).alias(c) if c in new else old[c].alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below 0.5."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    return toxicity.score(docs, model).where("score < 0.5").select("document.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return _with_text(common_lines.drop_common_lines(docs), docs.columns, "n_dropped")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Rows without an id stay.  Of rows that share an id, each different text stays.
    """
    first = simhash.near_duplicates(docs).where("doc_id = component_id").groupBy("doc_id").count()
    kept = [docs.join(first.where(rows).hint("merge"), "doc_id", "left_semi") for rows in ("count = 1", "count > 1")]
    return kept[0].unionByName(kept[1].dropDuplicates(["doc_id", "text"])).unionByName(docs.where("doc_id is null"))


def drop_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 35 or more words that occur more than once."""
    return _with_text(repeats.remove_repeats(docs), docs.columns, "n_removed")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences: each a power of two long and from one document."""
    out = packing.pack(docs.select("doc_id", "text"), queries.vocabulary_path())
    return out.select("document.doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("common_lines", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs, folder = read_table(spark, tables_dir, "documents"), shared_work_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
