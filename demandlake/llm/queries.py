"""Corpus jobs over the tables of one folder, each ``(spark, data_root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlake.llm import contamination, neardup, ngrams, packing, substrings, toxicity, warc, whitening, wrappers
from demandlake.session import run_scoped_path


def _table(spark: SparkSession, data_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_root}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_root: str) -> DataFrame:
    """Per document, how many of its words lie in passages of 10 words shared with benchmark items."""
    found = contamination.contaminated_spans(
        _table(spark, data_root, "documents"), _table(spark, data_root, "benchmark"), window=10
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )


def repeated_passages(spark: SparkSession, data_root: str) -> DataFrame:
    """Per document, the words inside windows of 35 words that occur more than once, and a digest of the rest."""
    report = substrings.repetition_report(_table(spark, data_root, "documents"), length=35)
    return report.withColumnRenamed("id", "doc_id")


def near_duplicate_groups(spark: SparkSession, data_root: str) -> DataFrame:
    """Per document, the smallest id among the near duplicates it is linked to, and whether it is the one to keep."""
    found = neardup.near_duplicates(_table(spark, data_root, "documents"), shingle=3, percent=85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def page_archives(spark: SparkSession, data_root: str) -> DataFrame:
    """Write all pages to archives that store repeated payloads once, read them back and resolve the revisits."""
    path = run_scoped_path(spark, "archives")
    warc.write_archives(_table(spark, data_root, "pages"), path, min_bytes=1000)
    records = warc.resolve_revisits(warc.read_archives(spark, path).drop("payload"))
    return records.select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("original_page").cast("long").alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents as tokens, packed into as few sequences of 1024 tokens as the search finds."""
    pieces = packing.tokenize(_table(spark, data_root, "documents"), capacity=1024)
    placed = packing.pack(packing.checksums(pieces), capacity=1024)
    return placed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


#: Scores from which a document counts as toxic.
TOXIC_FROM = 0.7


def held_out(third: str = "doc_id"):
    """Whether a document is kept from training: one in three, by the checksum of its id."""
    return F.crc32(F.col(third).cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, data_root: str) -> toxicity.Model | None:
    """The model of labelled documents that are not held out."""
    labels = _table(spark, data_root, "labels").where(~held_out())
    return toxicity.fit(toxicity.examples(_table(spark, data_root, "documents"), labels))


def toxicity_scores(spark: SparkSession, data_root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled two thirds that are not held out."""
    documents = _table(spark, data_root, "documents").select("doc_id", "text")
    scored = toxicity.score(documents, toxicity_model(spark, data_root), name="score")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, data_root: str) -> DataFrame:
    """The main text of every page, read by the wrapper of its host."""
    texts = wrappers.extract_main_text(_table(spark, data_root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_probabilities(spark: SparkSession, data_root: str) -> DataFrame:
    """Log-probability of every document under a word model of nine tenths of them."""
    learned = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    scored = ngrams.score_texts(_table(spark, data_root, "documents"), learned)
    return scored.select(
        F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def whitened_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """Every complete embedding along the four components of largest variance, in standard deviations."""
    rows = whitening.whiten(_table(spark, data_root, "embeddings"), components=4, grid=256)
    return rows.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))
