"""Path and small-file utilities for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way everywhere."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file is rewritten, or when a directory gains or loses files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{hadoop_path.getName()}, {get_size_bytes(spark, path)} bytes, modified at {modified_at}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def delete_on_exit(spark: SparkSession, directory: str) -> None:
    """Mark a directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.deleteOnExit(hadoop_path)


def list_file_paths(spark: SparkSession, directory: str) -> DataFrame:
    """List the paths of files directly inside a directory, including empty files, without opening them."""
    paths_rdd = spark._jsc.binaryFiles(directory).keys().rdd()
    java_dataset = spark._jsparkSession.createDataset(
        paths_rdd, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))
