"""Path utilities for any Hadoop-compatible file system available to the session."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinescope.errors import MissingInputError, SetupError


def _hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = _hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so it resolves the same way on every node."""
    file_system, jvm_path = _hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toUri().toASCIIString()


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = _hadoop_path(spark, path)
    return file_system.exists(jvm_path) and file_system.getFileStatus(jvm_path).isFile()


def require_input(spark: SparkSession, path: str, description: str) -> None:
    """Raise `MissingInputError` with the input's description and path if it does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"{description} not found at {path}")


def require_separate_output(spark: SparkSession, source: str, output: str) -> None:
    """Raise `SetupError` if `output` resolves to `source`, so a job cannot overwrite its inputs."""
    resolved = [
        fs.makeQualified(p)
        for fs, p in (_hadoop_path(spark, f) for f in (source, output))
    ]
    if resolved[0].equals(resolved[1]):
        raise SetupError(
            f"the output folder must differ from the input folder {source}"
        )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, jvm_path = _hadoop_path(spark, folder)
    entries = file_system.listStatus(jvm_path) if file_system.exists(jvm_path) else []
    return [entry.getPath().getName() for entry in entries]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder.rstrip("/"))
    file_system, jvm_path = _hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [
        entry.getPath().toString() for entry in file_system.globStatus(jvm_path) or []
    ]


def input_files(df: DataFrame) -> DataFrame:
    """Return each input file's URI in a `value` column, including files that yield no rows."""
    spark = df.sparkSession
    uris = Column(spark._jvm.org.apache.spark.sql.functions.lit(df._jdf.inputFiles()))
    return spark.range(1).select(F.explode(uris).alias("value"))


def relative_path(spark: SparkSession, path: str, uri: Column) -> Column:
    """Return a file's path relative to `path`, or its base name if `path` is the file itself."""
    file_system, jvm_path = _hadoop_path(spark, path)
    depth = file_system.makeQualified(jvm_path).depth() - is_file(spark, path)
    relative_uri = F.regexp_replace(
        uri, rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(relative_uri, F.lit("+"), F.lit("%2B")))


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for folders the caller created in this run."""
    file_system, jvm_path = _hadoop_path(spark, folder)
    file_system.delete(jvm_path, True)


def publish_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written folder to `target`, failing if the target already exists."""
    file_system, jvm_path = _hadoop_path(spark, target)
    file_system.mkdirs(jvm_path.getParent())
    if file_system.exists(jvm_path) or not file_system.rename(
        _hadoop_path(spark, source)[1], jvm_path
    ):
        raise SetupError(f"could not publish {target}; is another job writing there?")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")
