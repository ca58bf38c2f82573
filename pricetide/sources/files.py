"""Readers and writers for plain data files, always with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from pricetide import schemas

_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "ignoreNullFields": "false",
    "mode": "FAILFAST",
}


class FileSystem:
    """A thin wrapper around the Hadoop file system for `location`, with the operations that tables need."""

    def __init__(self, spark: SparkSession, location: str):
        self._path, self._paths_of, self._as_sequence = _get_java_helpers(spark._jvm)
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted absolute paths matching a glob pattern, fetched from the JVM as a single string."""
        statuses = self._system.globStatus(self._path(pattern))
        return (
            sorted(
                self._as_sequence(self._paths_of(statuses)).mkString("\n").split("\n")
            )
            if statuses
            else []
        )

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a uniquely named temporary directory and delete it on exit."""
        temp_dir = f"{parent_dir}/scratch-{uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def read_text(self, path: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self._system.exists(self._path(path)):
            return None
        with closing(self._system.open(self._path(path))) as file:
            return file.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""
        with closing(self._system.create(self._path(path))) as file:
            file.write(text.encode())


@cache
def _get_java_helpers(jvm) -> tuple:
    hadoop = jvm.org.apache.hadoop
    return (
        hadoop.fs.Path,
        hadoop.fs.FileUtil.stat2Paths,
        jvm.scala.Predef.genericWrapArray,
    )


def scan_table(
    spark: SparkSession, location: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or a directory of files."""
    return spark.read.schema(schema).format(file_format).load(location)


def stream_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they arrive in a directory, oldest first."""
    reader = spark.readStream.schema(schema).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(location)


def input_path(input_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a file or a directory."""
    return f"{input_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read one of the input tables."""
    return scan_table(
        spark, input_path(input_dir, table_name), schemas.INPUTS[table_name]
    )


def stream_input(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read one of the input tables as a stream."""
    # The streaming file source only accepts a single file as a glob pattern, hence the braces.
    pattern = input_path(input_dir, "{" + table_name + "}")
    return stream_table(
        spark, pattern, schemas.INPUTS[table_name], files_per_batch=files_per_batch
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def get_file_sizes(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the `path` and `n_bytes` of each file without opening it."""
    if not paths:
        return create_empty_df(
            spark, schemas.columns(path=schemas.TEXT, n_bytes=schemas.LONG)
        )
    return (
        spark.read.format("binaryFile")
        .load(paths)
        .select("path", col("length").alias("n_bytes"))
    )


def write_json_records(df: DataFrame, output_dir: str) -> None:
    """Write JSON Lines to a new directory, with ISO 8601 timestamps truncated to milliseconds."""
    df.write.options(**_JSON_OPTIONS).json(output_dir)


def read_json_records(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read the output of `write_json_records`. A malformed record fails the read instead of producing nulls."""
    return spark.read.schema(schema).options(**_JSON_OPTIONS).json(input_dir)
