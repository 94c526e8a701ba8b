"""From raw documents to token shards in five stages.

Each stage is a function of (spark, docs, tables_dir) that returns the documents it keeps. ``run`` writes every
stage's result as Parquet into the shared folder and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import byte_bpe, decontaminate, language_id, line_dedup, simhash
from storepulse.llm.tables import land, read_text_table

#: How far a language's score must lie above that of a blind guess, as a share of the way to certainty. With four
#: languages the limit is 0.35; clean texts of a word or two reach about 0.4.
MIN_LANGUAGE_GAIN = 2 / 15


def _as_documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents, with ``n_chars`` counted again where a stage has changed the text."""
    return docs.select(*(F.coalesce(F.char_length("text"), F.lit(0)).cast(docs.schema[c].dataType).alias(c)
                         if c == "n_chars" else F.col(c) for c in columns))


def min_language_score(n_languages: int) -> float:
    """The score under which a document is rejected, when its language is one of ``n_languages``."""
    return (1 + (n_languages - 1) * MIN_LANGUAGE_GAIN) / n_languages


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents written in one of the languages learned from the labelled ones.

    Without any label there is nothing to judge by, and all documents stay. With labels of a single language, every
    text that has a letter stays.
    """
    model = language_id.fit_languages(docs)
    if not model.languages:
        return docs
    found = language_id.predict_languages(docs.withColumnsRenamed({"lang_pred": "_lang_pred", "score": "_score"}), model)
    kept = found.where((F.col("lang_pred") != language_id.UNKNOWN)
                       & (F.col("score") >= min_language_score(len(model.languages))))
    return kept.drop("lang_pred", "score").withColumnsRenamed({"_lang_pred": "lang_pred", "_score": "score"})


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that ten or more documents share."""
    return _as_documents(line_dedup.drop_shared_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _as_documents(
        decontaminate.remove_passages(docs, read_text_table(spark, tables_dir, "benchmark")), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text: the training shards."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks())


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_text_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, tables_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
