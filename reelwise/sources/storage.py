"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work on any path that Spark can read.
"""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder within the same file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def new_hidden_sibling_path(path: str, suffix: str) -> str:
    """Return a unique sibling of ``path``, dot-prefixed so that Spark's readers ignore it."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}.{name}-{uuid.uuid4().hex}-{suffix}"


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path`` via a staging file, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.isDirectory(hadoop_path):
        raise IsADirectoryError(path)
    staging_path = new_hidden_sibling_path(path, "new")
    staging_hadoop_path = _resolve_hadoop_path(spark, staging_path)[1]
    stream = fs.create(staging_hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(staging_hadoop_path, hadoop_path):
        # Unlike the local file system, HDFS doesn't overwrite an existing file on rename.
        rename(spark, path, new_hidden_sibling_path(path, "replaced"))
        rename(spark, staging_path, path)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def delete_temp_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by ``create_temp_folder``. This is a no-op for any other folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def compute_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files.selectExpr(digest).first()[0].lower()
