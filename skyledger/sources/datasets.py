"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas

INPUT_SCHEMAS = {
    "flight_archives": schemas.ARCHIVES,
    "later_archives": schemas.ARCHIVES,
    "flight_extracts": schemas.EXTRACTS,
    "flights": schemas.FLIGHTS,
    "flight_fare_sales": schemas.FARE_SALES,
    "monthly_files": schemas.MONTHLY_FILES,
    "staging_flights": schemas.STAGED_FLIGHTS,
    "ops_flights": schemas.OPS_FLIGHTS,
    "airport_source": schemas.AIRPORT_SOURCE,
    "aircraft": schemas.AIRCRAFT,
    "ticket_classes": schemas.TICKET_CLASSES,
    "customers": schemas.CUSTOMERS,
    "bookings": schemas.BOOKINGS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in table_names]


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a table as a file stream using its declared schema."""
    # The file stream source requires a directory or glob; a glob also works for a single file.
    path_glob = table_path(data_dir, "{" + table_name + "}")
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path_glob)
