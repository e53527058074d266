"""A few file-system calls through Hadoop's FileSystem API, so they work on any store
Spark can write to (local disk, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    fs, hpath = _fs_and_path(spark, folder)
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath)
                  if s.isFile() and s.getPath().getName().endswith(suffix))


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` onto ``target`` in one rename, replacing an older ``target``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    gateway = spark.sparkContext._gateway
    options = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = overwrite
    context.rename(src, dst, options)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created earlier in the same call."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
