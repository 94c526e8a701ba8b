"""Quality rules per document and per host.

Every document is measured by simple text rules. The share of failing documents of each host is shrunk
towards the share over all hosts with a beta prior fitted to the hosts themselves, so that a host with few
documents isn't judged by chance. The verdict on the host is joined back to its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.tables import land

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], width: int) -> int:
    """How many words lie in a run of ``width`` words that occurs at least twice in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(width):
        runs = runs * _MIX + ids[i:i + n]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _measure(width: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            rows = []
            for data, n_chars in zip(texts.cast(pa.binary()), pc.utf8_length(texts).to_pylist()):
                data = data.as_py()
                words = data.split()
                lines = [x for x in data.split(b"\n") if x.strip()]
                rows.append((len(words), n_chars - sum(data.count(x) for x in SPACES),
                             sum(data.count(x) for x in SYMBOLS), len(lines) - len(set(lines)),
                             repeated_words(words, width)))
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"), *(pa.array(x) for x in columns)],
                ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
    return measure


def text_signals(docs: DataFrame, host: str = "source", repeat_width: int = 8) -> DataFrame:
    """Word, symbol and repetition counts of every text, with ``doc_id`` and ``host``.

    Words are parted by ASCII white space. A null text counts as an empty one.
    """
    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_measure(repeat_width), (
        f"doc_id {id_type}, host string, n_words bigint, word_chars bigint, n_symbols bigint, "
        "n_dup_lines bigint, n_repeat_words bigint"))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The beta distribution whose mean and spread match the failure rates of the hosts (method of moments).

    ``hosts`` has ``n_docs`` and ``n_failed``. Hosts that differ no more than chance explains give a strong
    prior; no hosts give a flat one.
    """
    n, failed, squares, k = hosts.agg(
        F.sum("n_docs"), F.sum("n_failed"), F.sum(F.col("n_failed") ** 2 / F.col("n_docs")), F.count("*")).first()
    if not n:
        return 1.0, 1.0
    mean = min(max(failed / n, 1e-6), 1 - 1e-6)
    spread = squares / n - mean ** 2 - mean * (1 - mean) * k / n
    strength = min(max(mean * (1 - mean) / spread - 1, 2.0), 1e6) if spread > 0 else 1e6
    return mean * strength, (1 - mean) * strength


def judge_hosts(signals: DataFrame, failed: str = "base_failed", max_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and ``host_ok``.

    Documents without a host form no host.
    """
    hosts = land(signals.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n_docs"), F.sum(F.col(failed).cast("long")).alias("n_failed")), "hosts")
    a, b = beta_prior(hosts)
    rate = (F.col("n_failed") + a) / (F.col("n_docs") + a + b)
    return hosts.select("host", "n_docs", "n_failed", rate.alias("host_rate"), (rate <= max_rate).alias("host_ok"))


def quality_rules(docs: DataFrame, host: str = "source", min_words: int = 20, max_repeat_percent: int = 30,
                  max_host_rate: float = 0.5) -> DataFrame:
    """Signals, ``base_failed``, the host's shrunk failure rate and ``kept`` for every document.

    A document fails by itself when it has under ``min_words`` words or more than ``max_repeat_percent`` of
    them lie in repeated runs. Of the others, those on a host whose shrunk rate exceeds ``max_host_rate`` are
    dropped too. A document without a host is judged by its own text alone. Repeated rows are judged one by one.
    """
    bad = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    signals = land(text_signals(docs, host).withColumn("base_failed", bad), "signals")
    hosts = judge_hosts(signals, max_rate=max_host_rate).select("host", "host_rate", "host_ok")
    return signals.join(hosts, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce("host_ok", F.lit(True))).drop("host_ok")
