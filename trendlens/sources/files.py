"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import re

from pyspark.sql import SparkSession


def join_path(folder: str, name: str) -> str:
    """Return the path of ``name`` inside ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}"


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(location))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def sibling_path(spark: SparkSession, folder: str, area: str) -> str:
    """Return ``<parent>/<area>/<name>`` for a folder at ``<parent>/<name>``."""
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    return f"{parent}/{area}/{name}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    (fs, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot move {source} to {target}")


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return glob matches as paths relative to ``folder``, or an empty list if it is missing."""
    statuses = _glob(spark, folder, pattern)
    if not len(statuses):
        return []
    # Fetch the listing as a single string, since one Py4J call per entry would be slow.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    depth = pattern.count("/") + 1
    return ["/".join(path.split("/")[-depth:]) for path in listing.split("\0")]


def count_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in the folder that match the glob pattern."""
    return len(_glob(spark, folder, pattern))


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in the folder."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def count_row_groups(spark: SparkSession, parquet_file: str) -> int:
    """Return a Parquet file's row group count, which limits its read parallelism."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    _, path = _resolve_hadoop_path(spark, parquet_file)
    return reader.readFooter(spark._jsc.hadoopConfiguration(), path).getBlocks().size()


def make_session_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if fs.exists(path) or not fs.mkdirs(path):
        raise FileExistsError(f"cannot create {folder} as a new folder")
    fs.deleteOnExit(path)


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, path = _resolve_hadoop_path(spark, join_path(escape_glob(folder), pattern))
    return fs.globStatus(path) or []


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
