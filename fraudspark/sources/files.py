"""File operations that Spark's readers and writers do not provide, for any file system Spark supports."""

import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, unhex, when


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, path: str) -> Iterator[str]:
    """Recursively yield the file URIs under ``path``, including hidden files. ``path`` may be a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    pending = [hadoop_path]
    while pending:
        for status in fs.listStatus(pending.pop()):
            if status.isDirectory():
                pending.append(status.getPath())
            else:
                yield status.getPath().toUri().toString()


def read_files(
    spark: SparkSession, uris: Sequence[str], source_format: str, **options: str
) -> DataFrame:
    """Read exactly the given files, adding each row's source ``uri`` and ``block`` offset.

    Spark skips files whose names start with a dot or an underscore, even when listed explicitly. These are read
    through links in a Hadoop ViewFs mount table scoped to this scan. Each link name is the hex-encoded file URI.
    """
    mount_table = f"files{uuid.uuid4().hex}"
    links = {
        uri: uri.encode().hex()
        for uri in uris
        if uri.rpartition("/")[2].startswith((".", "_"))
    }
    reader = spark.read.options(
        **{
            f"fs.viewfs.mounttable.{mount_table}.link./{name}": uri
            for uri, name in links.items()
        }
    )
    paths = [
        (
            f"viewfs://{mount_table}/{links[uri]}"
            if uri in links
            else _escape_glob(unquote(uri))
        )
        for uri in uris
    ]
    input_uri = col("_metadata.file_path")
    target_uri = unhex(substring_index(input_uri, "/", -1)).cast("string")
    return reader.load(paths, source_format, **options).select(
        "*",
        when(input_uri.startswith(f"viewfs://{mount_table}/"), target_uri)
        .otherwise(input_uri)
        .alias("uri"),
        col("_metadata.file_block_start").alias("block"),
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. Raises if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file within the same file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_filesystem_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _escape_glob(path: str) -> str:
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
