"""Tables that a stream writes as one increment per micro-batch and merges as they age.

An increment holds what its micro-batch adds or changes, so the work of a batch follows its new rows. Sixteen
increments become one, sixteen of these become one again, and so on: readers open a number of folders that grows
with the logarithm of the number of batches. Every folder appears by one rename, so a repeated batch finds its own
increment in place, and readers never see half of one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storepulse.sources import folders


class Increments:
    """The increments under ``path``; ``merge`` makes of several increments' rows what one increment would hold."""

    def __init__(self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame],
                 partition_by: tuple[str, ...] = (), fan: int = 16):
        self.spark, self.path, self.merge, self.partition_by, self.fan = spark, path, merge, partition_by, fan
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def _folder(self, first: int, last: int) -> str:
        return f"{self.path}/span={first}_to_{last}"

    def _spans(self, first: int = 0, before: int | None = None) -> list[tuple[int, int]]:
        """The fewest spans of batches that hold all increments from ``first`` on and before another."""
        names = [n[5:].split("_to_") for n in folders.names_in(self.spark, self.path) if n.startswith("span=")]
        found, reached = [], first - 1
        for start, negative_end in sorted((int(a), -int(b)) for a, b in names):
            if start > reached and (before is None or -negative_end < before):
                found.append((start, -negative_end))
                reached = -negative_end
        return found

    def _read(self, spans: list[tuple[int, int]]) -> DataFrame | None:
        # A folder without rows has no files that could tell its columns.
        spans = [s for s in spans if any(n.startswith("_day=") or n[0] not in "_." for n in folders.names_in(self.spark, self._folder(*s)))]
        if not spans:
            return None
        return self.spark.read.option("basePath", self.path).parquet(*(self._folder(*s) for s in spans)).drop("span")

    def read(self, before: int | None = None) -> DataFrame | None:
        """Rows of all increments, or of those before a batch; several may stand for one. None if there are none."""
        return self._read(self._spans(before=before))

    def added(self, batch_id: int) -> DataFrame | None:
        """The increment of one batch; None if it has no rows."""
        return self._read([(batch_id, batch_id)])

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Write the increment of a batch, unless an earlier attempt has done so."""
        folder = self._folder(batch_id, batch_id)
        if not folders.exists(self.spark, folder):
            folders.publish(rows, folder, self.partition_by)
            self._made.add(folder)

    def settle(self, batch_id: int) -> None:
        """Merge the spans that end with this batch.

        Of the merged spans those made in this run are removed one merge later, when their readers are done.
        """
        size = self.fan
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            spans = self._spans(first, batch_id + 1)
            if len(spans) > 1:
                merged = self._folder(first, batch_id)
                folders.publish(self.merge(self._read(spans)), merged, self.partition_by)
                for folder in self._replaced:
                    folders.remove(self.spark, folder)
                self._made.add(merged)
                self._replaced = [f for f in (self._folder(*s) for s in spans) if f in self._made]
            size *= self.fan
