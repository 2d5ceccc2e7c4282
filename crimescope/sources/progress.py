"""Where a job left off: folders in which a later run over the same source carries on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SCHEMA = "path string, length long, changed timestamp"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store its path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Path, length and time of change of the files under paths or patterns; their content isn't read."""
    found = spark.read.format("binaryFile").load(paths if isinstance(paths, str) else list(paths))
    return found.select("path", "length", F.col("modificationTime").alias("changed"))


def resume_folder(spark: SparkSession, root: str, sources: str | Sequence[str], growing: bool = True) -> str:
    """The folder under ``root`` of the runs that have read these source files, or a fresh one.

    Runs carry on in one folder while every file that an earlier run saw is still there unchanged; new
    files may have come, unless ``growing`` is off.  A replaced or missing file starts a fresh folder.
    """
    files, run = list_files(spark, sources), 0
    while path_exists(spark, f"{root}/{run + 1}/files/_SUCCESS"):
        run += 1
    if run:
        seen = spark.read.parquet(f"{root}/{run}/files")
        new = files.join(seen, files.columns, "left_anti")
        if seen.join(files, files.columns, "left_anti").isEmpty() and (growing or new.isEmpty()):
            if not new.isEmpty():
                new.write.mode("append").parquet(f"{root}/{run}/files")
            return f"{root}/{run}"
    files.write.mode("overwrite").parquet(f"{root}/{run + 1}/files")
    return f"{root}/{run + 1}"
