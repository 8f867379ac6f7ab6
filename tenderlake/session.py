"""Where jobs write intermediate and output tables.

Writes go under the shared folder the cluster names in ``spark.checkpoint.dir``
so that they survive the loss of an executor.  Only a local-mode session with
no such setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only for local sessions without it."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tenderlake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder, named after its use."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


class WorkTables:
    """Intermediate tables of one job, written under the shared folder and read back.

    Writing a table cuts the lineage, so a lost executor costs at most the
    stage that was running.  ``drop`` deletes only tables this object wrote.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self.folder = new_work_dir(spark, name)
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this job and return it as read back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables written here that nothing reads any more."""
        jvm, conf = self._spark._jvm, self._spark._jsc.hadoopConfiguration()
        for name in self._written.intersection(names):
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(conf).delete(path, True)
            self._written.discard(name)
