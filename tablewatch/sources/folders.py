"""Folders on any file system accessible through the cluster's Hadoop configuration."""

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WORK_SETTING = "spark.tablewatch.workDir"


@dataclass(frozen=True)
class Folder:
    """A path with file system operations that the DataFrame API does not provide. Never deletes data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def read_text(self, name: str) -> str:
        """Read a small text file in this folder."""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        fs, path = (self / name)._resolve()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def newest_file(self) -> "Folder":
        """Return the most recently modified data file at or below this path, or the path itself if there is none."""
        fs, path = self._resolve()
        if fs.getFileStatus(path).isFile():
            return self
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        latest_path = files_df.agg(
            F.max(struct("modificationTime", "path"))["path"]
        ).first()[0]
        return Folder(self.spark, latest_path or self.path)

    def required_parquet_columns(self) -> frozenset[str]:
        """Return the columns marked REQUIRED in the Parquet footer. Spark reads all columns as nullable."""
        fs, path = self._resolve()
        footer = self._java("org.apache.parquet.hadoop.ParquetFileReader").readFooter(
            fs.getConf(), path
        )
        fields = footer.getFileMetaData().getSchema().getFields()
        return frozenset(
            field.getName()
            for field in fields
            if field.getRepetition().name() == "REQUIRED"
        )

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)


def shared_folder(spark: SparkSession) -> Folder:
    """Return the application's checkpoint folder, which is accessible to all executors.

    It is located under ``spark.checkpoint.dir``. Only local sessions may leave that unset, and use a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (current_dir or "").startswith(
        f"{Folder(spark, configured_dir).qualified()}/"
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewatch-"))
    return Folder(spark, sc.getCheckpointDir())


def work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique folder for one job's tables, under ``WORK_SETTING`` if set, otherwise the shared folder."""
    configured_dir = spark.conf.get(WORK_SETTING, None)
    return (
        Folder(spark, configured_dir) if configured_dir else shared_folder(spark)
    ) / f"{prefix}-{uuid.uuid4().hex}"
