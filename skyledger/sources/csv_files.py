"""Lossless reading and writing of UTF-8 CSV files with a header row.

Whitespace, quotes and line breaks are preserved. Null is written as an empty field and an empty
string as ``""``.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.locations import Location
from skyledger.sources.tables import observe_row_count

_PREVIOUS_OUTPUT_GLOB = "{part-*.csv,_temporary}"
_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}

# Spark reads both empty fields and nullValue as null, and nullValue defaults to the empty string.
# Setting it to a Unicode noncharacter preserves quoted empty fields as empty strings.
_UNUSED_NULL_MARKER = chr(0xFFFF)


def write_csv(df: DataFrame, path: str) -> int:
    """Write a directory of CSV part files and return the number of rows written.

    Overwrites previous CSV output at ``path``. If the path holds other data instead, raises
    ``FileExistsError`` and leaves it untouched.
    """
    output_dir = Location(df.sparkSession, path)
    if not any(output_dir.glob(_PREVIOUS_OUTPUT_GLOB)) and output_dir.names():
        raise FileExistsError(f"{path} holds something other than earlier CSV output")
    df, get_row_count = observe_row_count(df)
    df.write.mode("overwrite").options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(path)
    return get_row_count()


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, matching columns by name.

    Columns in ``schema`` are required and use its types; all others are read as strings. Fails on
    missing input, mismatched headers or values of the wrong type. Spark can split a large file
    across tasks only when ``multiline`` is disabled, which requires that no value contains a line
    break.
    """
    header = _create_csv_reader(spark, multiline).csv(path).columns
    declared_types = schemas.get_column_types(schema) if schema else {}
    if missing_columns := [name for name in declared_types if name not in header]:
        raise ValueError(f"{path} lacks the columns {missing_columns}")
    read_schema = schemas.schema(
        **{name: declared_types.get(name, schemas.STRING) for name in header}
    )
    return (
        _create_csv_reader(spark, multiline)
        .schema(read_schema)
        .csv(path, enforceSchema=False)
    )


def read_csv_by_position(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read CSV files, matching columns to ``schema`` by position and ignoring header names."""
    return _create_csv_reader(spark, multiline).schema(schema).csv(path)


def _create_csv_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=multiline,
        mode="FAILFAST",
        nullValue=_UNUSED_NULL_MARKER,
    )
