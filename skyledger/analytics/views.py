"""Dashboard views, defined once in SQL and either run on DataFrames or published to the catalog."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.expressions import quote_identifier
from skyledger.parallel import run_concurrently
from skyledger.sources.locations import Location


@dataclass(frozen=True)
class View:
    """A named SQL query that references its tables through placeholders such as ``{bookings}``."""

    name: str
    sql: str

    def over(self, **tables: DataFrame) -> DataFrame:
        """Run the query with each placeholder bound to the given DataFrame."""
        spark = next(iter(tables.values())).sparkSession
        # Spark uncaches DataFrames passed directly to a query; a projection keeps them cached.
        return spark.sql(
            self.sql, **{name: df.selectExpr("*") for name, df in tables.items()}
        )


def publish_views(
    spark: SparkSession,
    views: Iterable[View],
    table_paths: Mapping[str, str],
    database: str | None = None,
) -> list[str]:
    """Create or replace views over Parquet tables and return the names of all dashboard views.

    Views are temporary unless ``database`` is given, in which case they are persisted for other
    clients. They are stored as SQL text and redo the file listing on every query, so they stay
    current when a table is rebuilt.
    """
    relations = {
        name: f"parquet.{quote_identifier(Location(spark, path).qualified())}"
        for name, path in table_paths.items()
    }
    view_prefix = (
        f"VIEW {quote_identifier(database)}." if database else "TEMPORARY VIEW "
    )
    statements = [
        f"CREATE OR REPLACE {view_prefix}{view.name} AS {view.sql.format(**relations)}"
        for view in views
    ]
    run_concurrently(
        spark, *(partial(spark.sql, statement) for statement in statements)
    )
    return list_published_views(spark, database)


def list_published_views(spark: SparkSession, database: str | None = None) -> list[str]:
    """Return the sorted names of the available dashboard views."""
    database_clause = f"IN {quote_identifier(database)}" if database else ""
    rows = spark.sql(f"SHOW VIEWS {database_clause} LIKE 'vw_*'").collect()
    return sorted({row.viewName for row in rows})


def read_views(
    spark: SparkSession, views: Iterable[View], database: str | None = None
) -> list[DataFrame]:
    """Read published views by name, returning one DataFrame per view."""
    prefix = f"{quote_identifier(database)}." if database else ""
    return run_concurrently(
        spark, *(partial(spark.table, prefix + view.name) for view in views)
    )
