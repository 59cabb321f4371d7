"""Streaming scans of raw tables and versioned micro-batch state."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from cambio.schemas import RAW_TABLES
from cambio.sources.tables import check_columns


def _is_folder(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(at).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """Stream the files of raw table ``name`` from ``folder`` with its declared schema.

    The table is ``<name>.parquet`` in ``folder``, a single file or a folder of
    part files; pass ``glob="*.parquet"`` for a landing folder that receives new
    files.
    """
    reader = spark.readStream.schema(RAW_TABLES[name])
    table = f"{folder.rstrip('/')}/{name}.parquet"
    if glob is None:
        check_columns(spark, table, name)
    if glob is None and _is_folder(spark, table):
        folder = table
    else:
        # A stream cannot start from the path of a file, only from the folder around it.
        reader = reader.option("pathGlobFilter", glob or f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


_LOG = StructType([StructField("batch_id", LongType())])


class BatchVersions:
    """A table that every micro-batch rewrites or adds to, kept as one folder per batch.

    Batch ``b`` reads the version of the latest earlier logged batch and
    writes ``v=b``, never the folder it reads; re-running a batch after a
    failure rewrites the same folder from the same input, so the result is
    exactly-once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _logged(self) -> list[int]:
        try:
            rows = self.spark.read.schema(_LOG).parquet(f"{self.folder}/_log").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted({r["batch_id"] for r in rows})

    def before(self, batch_id: int) -> DataFrame | None:
        earlier = [b for b in self._logged() if b < batch_id]
        return self.spark.read.parquet(f"{self.folder}/v={earlier[-1]}") if earlier else None

    def all_before(self, batch_id: int) -> DataFrame | None:
        """What all earlier batches wrote, for a table that batches add to."""
        earlier = [f"{self.folder}/v={b}" for b in self._logged() if b < batch_id]
        return self.spark.read.option("basePath", self.folder).parquet(*earlier).drop("v") if earlier else None

    def latest(self) -> DataFrame | None:
        done = self._logged()
        return self.spark.read.parquet(f"{self.folder}/v={done[-1]}") if done else None

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the version of a batch and log it; returns it as written."""
        df.write.mode("overwrite").parquet(f"{self.folder}/v={batch_id}")
        self.spark.createDataFrame([(batch_id,)], _LOG).coalesce(1).write.mode("append").parquet(f"{self.folder}/_log")
        return self.spark.read.parquet(f"{self.folder}/v={batch_id}")


def run_to_end(writer, checkpoint: str):
    """Start a stream writer that processes everything available, and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
