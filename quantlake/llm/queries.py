"""The operators applied to a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.llm import collocations, decontamination, exact_dedup, language_id, main_text, near_dedup, piece_encoding, quality, repeated_passages, secret_scan, token_alignment, token_counts, toxicity
from quantlake.sources.tables import read_table


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("plain", lambda s: s.kind == kind)).cast("long")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, plain and encoded: counts by kind and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *(_number_of(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_span_list(F.col("plain")), 256).alias("base_sha256"),
        _span_list(F.col("found")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are part of a benchmark phrase, and of which items."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r.last - r.first)
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the first of its exact copies, and whether it is that one."""
    return exact_dedup.group_copies(read_table(spark, data_dir, "documents"))


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learned from the labelled documents outside the held-out third."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).hint("merge")
    return toxicity.train(documents.select("doc_id", "text").where(_fold(F.col("doc_id"), 3) != 1).join(known, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; labels of the held-out third aren't learned from."""
    documents = read_table(spark, data_dir, "documents")
    scores = toxicity.score_texts(documents, toxicity_model(documents, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", (_fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= toxicity.REJECT_AT).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out from learning."""
    documents = read_table(spark, data_dir, "documents")
    profiles = language_id.learn_profiles(documents.where(_fold(F.col("doc_id"), 4) != 2))
    found = language_id.identify_languages(documents, profiles)
    return found.select("doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the group of near copies it belongs to, and whether it stays."""
    return near_dedup.group_near_copies(read_table(spark, data_dir, "documents"))


def vocabulary_path(path: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_ids(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text. The model is
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names, unless a path is given."""
    encoded = piece_encoding.encode_documents(read_table(spark, data_dir, "documents"), vocabulary_path(model_path))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "restored")


def document_token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The number of tokens of every document under the same model."""
    return token_counts.count_document_tokens(read_table(spark, data_dir, "documents"), vocabulary_path(model_path))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    found = repeated_passages.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document, and whether it is good enough to train on."""
    documents, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    model = quality.train(documents.select("doc_id", "text").join(known, "doc_id"))
    return quality.judge_texts(documents, model)


def token_correspondence(spark: SparkSession, data_dir: str, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with a digest of the groups."""
    paths = vocabulary_path(byte_path, "byte_bpe_50k.json"), vocabulary_path(piece_path)
    aligned = token_alignment.align_documents(read_table(spark, data_dir, "documents"), *paths)
    return aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
