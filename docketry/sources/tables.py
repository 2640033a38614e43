"""Read input tables with their declared schemas from ``NAME.parquet`` files or directories in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from docketry.schema import INPUT_SCHEMAS
from docketry.sources.files import Location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_increment: int | None = None,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = f"{data_dir}/{name}.parquet"
    # By default Spark ignores files over a week older than the newest one, which could skip late-arriving copies.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_increment:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{data_dir}/{{{name}}}.parquet" if Location(spark, path).is_file() else path
    )
