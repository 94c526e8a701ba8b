"""The text operators applied to the tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from storepulse.llm import (byte_bpe, compression_quality, decontaminate, host_quality, html_text, language_id, line_dedup, simhash,
                            token_alignment, url_filter)
from storepulse.llm.tables import read_text_table

#: Host, path and verdict of the URL rules in production.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow"))


def _id_hash() -> Column:
    """The CRC of the doc_id's text, which deals documents into training and held-out rows."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))


def host_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text signals, base verdict and final verdict of every document, with its host's failure rate."""
    return host_quality.quality_rules(read_text_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    docs = read_text_table(spark, tables_dir, "documents")
    held_out = _id_hash() % 4 == 2
    model = language_id.fit_languages(docs, usable=~held_out)
    found = language_id.predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page by the URL rules and the page's aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.filter_urls(read_text_table(spark, tables_dir, "pages"), rules)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every page."""
    return html_text.extract_text(read_text_table(spark, tables_dir, "pages"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks()
    tokens = byte_bpe.encode_texts(read_text_table(spark, tables_dir, "documents"), ranks)
    return byte_bpe.decode_tokens(tokens, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and which items they come from."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_text_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document because ten or more documents share them, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(read_text_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read_text_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the byte-level and the piece tokenizer overlap in every document."""
    found = token_alignment.align_tokens(read_text_table(spark, tables_dir, "documents"), token_alignment.read_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; a third of them is held out from training."""
    docs, held_out = read_text_table(spark, tables_dir, "documents").select("doc_id", "text"), _id_hash() % 3 == 1
    model = compression_quality.fit_quality(docs, read_text_table(spark, tables_dir, "labels"), usable=~held_out)
    return compression_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
