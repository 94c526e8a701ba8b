"""Dropping lines that many documents share, such as menus, licence lines and copied passages.

Lines are compared by a 128-bit hash of their normalised text. Hashes found in enough documents are landed as
a table; joined to the hashes of each document they tell which of its lines go. Counting happens in map tasks
first, and joins read landed tables, so Spark can split a line that most documents contain. The lines to drop
grow with the documents, so both are sorted by document and merged, at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.column import Column

from storepulse.llm.tables import ascii_lower, free_name, land

SPACES = " \t\n\v\f\r"


def line_key(line: Column) -> Column:
    """Trim ASCII white space and lower-case A-Z."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(lines: Column, min_chars: int) -> Column:
    """One hash for each line, null for lines whose key is shorter than ``min_chars``."""
    def hashed(line: Column) -> Column:
        return F.when(F.char_length(line) >= min_chars, F.unhex(F.md5(line.cast("binary"))))

    return F.transform(F.transform(lines, line_key), hashed)


def shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> tuple[DataFrame, DataFrame]:
    """The distinct line hashes of each document, and the hashes found in at least ``min_docs`` documents.

    A ``doc_id`` that repeats counts once; rows without one count as one document.
    """
    per_doc = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"), F.explode(
        F.array_distinct(_hashes(_lines(F.col("text")), min_chars))).alias("line")).where("line IS NOT NULL")
    frequent = per_doc.groupBy("line").agg(F.count_distinct("doc").alias("n_docs")).where(F.col("n_docs") >= min_docs)
    return per_doc, land(frequent, "frequent_lines")


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines are parted by ``\\n``; those left are joined again in their order. A null or empty text is one empty
    line, which stays. Lines under ``min_chars`` characters after normalising always stay. Other columns are
    returned as they are; columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    per_doc, frequent = shared_lines(docs, min_docs, min_chars)
    key, shared, kept = (free_name(docs, c) for c in ("_doc_key", "_shared_lines", "_kept"))
    dropped = land(per_doc.join(frequent.select("line"), "line").groupBy("doc").agg(
        F.collect_set("line").alias(shared)), "dropped_lines")
    kept_names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*kept_names, F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(key)).join(
        dropped.withColumnRenamed("doc", key).hint("merge"), key, "left")
    lines = _lines(F.col("text"))
    marked = F.arrays_zip(lines.alias("line"), _hashes(lines, min_chars).alias("hash"))
    stays = F.filter(marked, lambda x: x["hash"].isNull() | ~F.array_contains(F.col(shared), x["hash"]))
    rest = F.when(F.col(shared).isNull(), lines).otherwise(F.transform(stays, lambda x: x["line"]))
    return joined.withColumn(kept, rest).select(
        *(F.array_join(kept, "\n").alias("text") if c == "text" else F.col(c) for c in kept_names),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(kept)).cast("long").alias("n_dropped"))
