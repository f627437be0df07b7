"""Stream sources over stored Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Read a Parquet table as an append-only stream of its files.

    A folder streams every file that lands in it; a single file is streamed
    from its folder through a name filter. The schema is taken from the
    table as it is now, so later files must share it.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)
