"""Where a run's tables live.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver see the
same files. A private folder is made only when that setting is absent in a
local session; on a cluster its absence is an error.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


#: Messages hold long ids in hexadecimal digits, which this codec halves and Spark's default one doesn't.
COMPRESSION = "zstd"


def scratch_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set a private one only if unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="lapsekit-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def try_read(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame | None:
    """Read a table folder, or ``None`` when nothing was written there yet."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        if schema is None:
            df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Several later steps then use the same rows without computing them again,
    also after an executor was lost. A small table read back this way also
    leaves the other side of a join to be split where one key holds much of it.
    """
    path = f"{scratch_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Store:
    """A folder holding the outbox, audit trail and table versions of runs."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "run") -> "Store":
        """A new, empty store under the session's shared folder."""
        return cls(f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}")

    @classmethod
    def lasting(cls, spark: SparkSession, tables: str, name: str) -> "Store":
        """The store that every run of job ``name`` over the folder ``tables`` shares.

        A rerun or restart therefore finds what earlier runs wrote. It lies
        under the session setting ``lapsekit.store``, or else under the shared
        checkpoint folder.
        """
        root = spark.conf.get("lapsekit.store", None) or scratch_root(spark)
        folder = hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:12]
        return cls(f"{root.rstrip('/')}/{name}-{folder}")

    @property
    def outbox(self) -> str:
        return f"{self.root}/outbox"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit_events"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"
