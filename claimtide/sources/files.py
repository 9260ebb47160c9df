"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# `is_write_complete` relies on the _SUCCESS marker, which some clusters disable by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Backup directory for replaced outputs. Spark's readers ignore names that start with an underscore.
REPLACED_DIR = "_replaced"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def reserve_output_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the path for the output ``name`` after checking that it is safe to overwrite.

    A hidden marker file next to an output records that a job created it. Only marked outputs are
    ever replaced, so a mistyped directory cannot overwrite input files.
    """
    path = f"{output_dir}/{name}"
    fs, marker = _resolve_path(spark, f"{output_dir}/.{name}.claimtide")
    if not fs.exists(marker):
        if exists(spark, path):
            raise FileExistsError(f"{path} is not the output of an earlier run")
        fs.createNewFile(marker)
    return path


def write_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a new staging directory, then rename the directory to ``path``.

    A failed write leaves the existing directory unchanged. After a successful write, the previous
    version is kept in the sibling `REPLACED_DIR` directory for rollback.
    """
    fs, target = _resolve_path(spark, path)
    parent = target.getParent().toString()
    run_id = uuid.uuid4().hex
    _, staging = _resolve_path(spark, f"{parent}/_staging-{run_id}")
    _, backup = _resolve_path(
        spark, f"{parent}/{REPLACED_DIR}/{target.getName()}-{run_id}"
    )
    try:
        write_fn(staging.toString())
        if fs.exists(target):
            fs.mkdirs(backup.getParent())
            _rename(fs, target, backup)
        _rename(fs, staging, target)
    finally:
        fs.delete(staging, True)


def write_single_file(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a new staging directory, then rename its single part file to ``path``.

    Readers see either the previous file or the complete new one.
    """
    fs, target = _resolve_path(spark, path)
    staging = f"{target.getParent().toString()}/_staging-{uuid.uuid4().hex}"
    try:
        write_fn(staging)
        (part_file,) = [
            name for name in list_directory(spark, staging) if name.startswith("part-")
        ]
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(hadoop.Path(staging, part_file), target, options)
    finally:
        fs.delete(_resolve_path(spark, staging)[1], True)


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"Could not rename {source} to {target}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
