"""Session settings the library relies on, and the shared work folder.

All reports interpret timestamps in UTC, so jobs pin the session time zone.
Jobs that persist tables or checkpoints write beneath the folder the cluster
names in ``spark.checkpoint.dir``; only when that setting is absent (local
runs and tests) does the library create a scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; dates and hours in reports are UTC.

    A repeated key in a JSON object takes its last value, as most parsers do,
    instead of making the whole message unreadable.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, a run on
    a single machine gets a scratch folder of its own, once per SparkContext;
    on a cluster, whose machines could not see it, that is an error.
    """
    current = spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        return current.rstrip("/")
    sc = spark.sparkContext
    if id(sc) not in _LOCAL_DIRS:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="storepulse-")
        sc.setCheckpointDir(folder)
        _LOCAL_DIRS[id(sc)] = folder
    return _LOCAL_DIRS[id(sc)]


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A fresh path under the shared folder for one job run's outputs."""
    base = shared_dir(spark)
    leaf = os.path.join(*parts) if parts else "run"
    if unique:
        leaf = f"{leaf}-{uuid.uuid4().hex[:12]}"
    return f"{base}/storepulse/{leaf}"
