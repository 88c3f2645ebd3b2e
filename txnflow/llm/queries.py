"""Named queries over a folder of stored tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnflow.llm import bpe, common_lines, language_model, licenses, packing, prefix_trie, quality, repeats, simhash, source_mix, target_sampling, top_products, toxicity
from txnflow.session import shared_work_dir
from txnflow.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of each document after passages of 35 or more repeated words are removed."""
    out = repeats.remove_repeats(_documents(spark, tables_dir))
    return out.select("document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id among its near copies."""
    out = simhash.near_duplicates(_documents(spark, tables_dir))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _share_of_ids(parts: int) -> Column:
    """Which rows fall in the held-out share of 1 / parts, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability, by a model that never saw a held-out tenth of them."""
    docs = _documents(spark, tables_dir).withColumn("held_out", _share_of_ids(10))
    return language_model.score_texts(docs, ~F.col("held_out")).select("document.doc_id", "document.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of each document's token ids and of the text decoded from them."""
    out = bpe.encode(_documents(spark, tables_dir), vocabulary_path(), keep=["doc_id"], and_decode=True)
    numbers = F.array_join(F.col("ids").cast("array<string>"), ",")
    return out.select("document.doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens, each from one document and a power of two long."""
    out = packing.pack(_documents(spark, tables_dir), vocabulary_path())
    return out.select("document.doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's lines left after lines found in ten or more documents are dropped."""
    out = common_lines.drop_common_lines(_documents(spark, tables_dir))
    return out.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def closest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding."""
    return top_products.top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices found in each document."""
    out = licenses.find_licenses(_documents(spark, tables_dir))
    return out.select("document.doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word", F.col("phrase_labels").alias("base_labels"), "labels", "score")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's text, and whether it passes the quality rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    folder = shared_work_dir(spark)
    measured = quality.measure(docs).select("document.doc_id", "document.lang", *quality.COUNTS)
    measured.write.parquet(f"{folder}/measured")
    measured = spark.read.schema(measured.schema).parquet(f"{folder}/measured")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct()
    cutoffs = quality.choose_cutoffs(measured.where(~failed).join(good, "doc_id", "left_semi"), F.lit(True), F.col("lang"))
    kept = ~failed & quality.passes(cutoffs, F.col("lang"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), kept.alias("kept"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """The toxicity model, trained without a held-out fifth of the documents."""
    return toxicity.fit(_documents(spark, tables_dir), read_table(spark, tables_dir, "labels"), ~_share_of_ids(5))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score, with a fifth of the documents held out of training."""
    out = toxicity.score(_documents(spark, tables_dir), toxicity_model(spark, tables_dir)).select("document.doc_id", "score")
    return out.select("doc_id", _share_of_ids(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def with_shared_openings(paths: DataFrame) -> DataFrame:
    """Give each five neighbouring conversations the opening of the first, as if they were branches of one chat.

    Up to eight of a conversation's first turns, by a checksum of its id, are replaced.
    """
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(5))
    shared = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(9)).cast("int")
    opening = F.first(F.when(F.col("conv_id") == first, F.slice("path", 1, 8)), ignorenulls=True).over(Window.partitionBy(first))
    rest = F.slice("path", shared + 1, F.greatest(F.size("path") - shared, F.lit(0)))
    return paths.select("conv_id", F.concat(F.coalesce(F.slice(opening, 1, shared), F.slice("path", 1, 0)), rest).alias("path"))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures for every distinct beginning of the conversations, in which groups of five share their openings."""
    paths = prefix_trie.conversation_paths(read_table(spark, tables_dir, "conversations"))
    return prefix_trie.prefix_trie(with_shared_openings(paths))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2 and 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    mix = source_mix.mix_sources(docs, lambda sources: [(5, 2, 1)[i % 3] for i in range(len(sources))])
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much their words are like the benchmark's."""
    return target_sampling.sample_like(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
