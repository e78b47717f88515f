"""File system helpers built on the Hadoop FileSystem API, to support any path Spark can read."""

import re
from collections.abc import Iterable
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Up to this many files, inspecting each on the driver is faster than launching a Spark job.
FEW_FILES = 32


def join_path(folder: str, *parts: str) -> str:
    """Join path components as strings, because `pathlib` would mangle `s3a://bucket`."""
    return "/".join([str(folder).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, text: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _resolve_path(spark, text)
    return fs.makeQualified(path).toString()


def escape_glob(uri: str) -> str:
    """Decode a file URI and escape its glob metacharacters."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths matching a path or glob, fetched from the JVM in bulk."""
    fs, path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(path)
    if not statuses:
        return []
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = _get_jvm_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)[1:-1]
    return re.split(rf",(?={re.escape(joined_paths.split(':')[0])}:/)", joined_paths)


def files(spark: SparkSession, pattern: str) -> DataFrame:
    """List data files under a path or glob, with columns `file` (URI), `length` and `modified`."""
    files_df = spark.read.load(str(pattern), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "_metadata.file_path as file", "length", "modificationTime modified"
    )


def digest(spark: SparkSession, pattern: str) -> str:
    """Return a hash of the file listing that changes when a file is added, removed or rewritten."""
    return files(spark, pattern).selectExpr("hex(bit_xor(xxhash64(*)))").first()[0]


def list_files_if_few(spark: SparkSession, pattern: str) -> list[str] | None:
    """Return the data file URIs, or None if there are more than `FEW_FILES`."""
    uris = files(spark, pattern)._jdf.inputFiles()
    return list(uris) if len(uris) <= FEW_FILES else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, path = _resolve_path(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    return sorted(status.getPath().getName() for status in statuses)


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob has any matches."""
    fs, path = _resolve_path(spark, pattern)
    return len(fs.globStatus(path) or []) > 0


def is_file(spark: SparkSession, text: str) -> bool:
    """Return whether the path is a regular file."""
    fs, path = _resolve_path(spark, text)
    return fs.isFile(path)


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total on-disk size of a file, a folder or all matches of a glob."""
    fs, path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(path) or []
    if len(statuses) > FEW_FILES:
        return files(spark, pattern).agg(F.sum("length")).first()[0] or 0
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def touch(spark: SparkSession, file: str) -> None:
    """Create an empty marker file."""
    write_file(spark, file, b"")


def write_file(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small file from the driver."""
    fs, path = _resolve_path(spark, file)
    with closing(fs.create(path)) as stream:
        stream.write(content)


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted on application exit. Raises if it already exists."""
    fs, path = _resolve_path(spark, folder)
    if fs.exists(path):
        raise FileExistsError(folder)
    fs.mkdirs(path)
    delete_on_exit(spark, folder)


def delete_on_exit(spark: SparkSession, folder: str) -> None:
    """Register a folder that this application just created for deletion on exit."""
    fs, path = _resolve_path(spark, folder)
    fs.deleteOnExit(path)


def remove_temp_folder(spark: SparkSession, folder: str) -> None:
    """Delete a temporary folder now. No-op unless it is registered for deletion on exit."""
    fs, path = _resolve_path(spark, folder)
    if fs.cancelDeleteOnExit(path):
        fs.delete(path, True)


def target(spark: SparkSession, output: str, name: str, inputs: Iterable[str]) -> str:
    """Return a dataset's output path. Raises if it would overwrite or add files to an input."""
    output_prefix = join_path(qualify_path(spark, join_path(output, name)), "")
    for pattern in inputs:
        for source in matching(spark, pattern):
            input_prefix = join_path(source, "")
            if input_prefix.startswith(output_prefix) or output_prefix.startswith(
                input_prefix
            ):
                raise ValueError(
                    f"the output {output_prefix} overlaps the input {source}"
                )
    return join_path(output, name)


def _resolve_path(spark: SparkSession, text: str) -> tuple[Any, Any]:
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(str(text))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _get_jvm_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark._jvm, name)
