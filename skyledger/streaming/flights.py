"""Streaming jobs for flight files, raw extract records and staged flights."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from skyledger import schemas
from skyledger.analytics.punctuality import monthly_airline_operations
from skyledger.functions.arithmetic import mean
from skyledger.functions.expressions import named_columns
from skyledger.operators import conforming
from skyledger.operators.cleaning import clean_extracts
from skyledger.plans.flight_loads import load_monthly_files
from skyledger.plans.store import Store
from skyledger.schemas import BIGINT, DATE, STRING, schema
from skyledger.sources.locations import Location
from skyledger.sources.tables import AppendTable, Table
from skyledger.streaming.batches import start_foreach_batch

_AIRLINE_MONTHLY_SCHEMA = schema(
    month_start=DATE,
    reporting_airline=STRING,
    total_flights=BIGINT,
    cancellations=BIGINT,
    diversions=BIGINT,
    late_flights=BIGINT,
)

_CARRIER_DAILY_SCHEMA = schema(
    flight_date=DATE,
    carrier_code=STRING,
    total_flights=BIGINT,
    cancellations=BIGINT,
    late_arrivals=BIGINT,
    average_arrival_delay=DecimalType(14, 2),
)


class MonthlyFlightsStream:
    """Ingests incoming files into a store and maintains monthly airline metrics in ``result``.

    The metrics cover only files ingested by this stream, not those loaded by other jobs.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.store = Store(spark, path)
        self.result = Table(
            self.store.root, "airline_months", _AIRLINE_MONTHLY_SCHEMA, "month_start"
        )

    def start(
        self, files_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        return [
            start_foreach_batch(
                files_df, self._write, self.store.root, "monthly_flights", every
            )
        ]

    def _write(self, files_df: DataFrame, batch_id: str) -> None:
        load_monthly_files(self.store, files_df, batch_id)
        delta_df = monthly_airline_operations(self.store.flights.read(load=[batch_id]))
        self.result.accumulate(delta_df, ["month_start", "reporting_airline"], batch_id)


class DailyCarrierDelaysStream:
    """Cleans incoming extract records and maintains daily delay metrics per carrier in ``result``.

    Dates and carriers have low cardinality, so the running aggregates are kept in streaming state.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.root = Location(spark, path)
        self.result = Table(
            self.root, "carrier_days", _CARRIER_DAILY_SCHEMA, "flight_date"
        )
        self.quarantine = AppendTable(
            self.root, "quarantined_extracts", schemas.EXTRACTS
        )

    def start(
        self, extracts_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        keys = ["flight_date", "carrier_code"]
        has_keys = "flight_date IS NOT NULL AND carrier_code IS NOT NULL"
        cleaned_df = clean_extracts(
            extracts_df.selectExpr("*", "struct(*) AS delivered")
        )
        daily_metrics_df = (
            cleaned_df.filter(has_keys)
            .groupBy(*keys)
            .agg(
                *named_columns(
                    total_flights="count(*)",
                    cancellations="count_if(cancelled)",
                    late_arrivals="count_if(is_arrival_delayed_15)",
                    average_arrival_delay=mean("arrival_delay"),
                )
            )
        )
        invalid_df = cleaned_df.filter(f"NOT ({has_keys})").select("delivered.*")

        def upsert_batch(updates_df: DataFrame, _batch_id: str) -> None:
            self.result.upsert(updates_df, keys)

        return [
            start_foreach_batch(
                daily_metrics_df, upsert_batch, self.root, "carrier_days", every
            ),
            start_foreach_batch(
                invalid_df,
                self.quarantine.append,
                self.root,
                "unusable_extracts",
                every,
            ),
        ]


class StagedFlightsDedupStream:
    """Deduplicates staged flights into ``result``, no matter how late a duplicate arrives.

    Streaming state holds each row's first-seen timestamp. Unlike ``dropDuplicates``, this
    aggregation combines duplicates map-side, before the shuffle.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.root = Location(spark, path)
        self.result = AppendTable(
            self.root, "distinct_flights", schemas.OPS_RECORD, "flight_date"
        )
        self.quarantine = AppendTable(
            self.root, "incomplete_flights", schemas.OPS_RECORD
        )

    def start(
        self, staged_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        flights_df = conforming.conform_staged(staged_df)
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable on replay.
        timestamped_df = flights_df.filter(conforming.IS_COMPLETE).selectExpr(
            "*", "current_timestamp() AS came"
        )
        first_seen_df = (
            timestamped_df.groupBy(*flights_df.columns)
            .agg(*named_columns(is_new="min(came) = max(came)"))
            .filter("is_new")
        )
        incomplete_df = conforming.find_incomplete_flights(flights_df)
        return [
            start_foreach_batch(
                first_seen_df, self._write, self.root, "first_seen", every
            ),
            start_foreach_batch(
                incomplete_df, self.quarantine.append, self.root, "incomplete", every
            ),
        ]

    def _write(self, first_seen_df: DataFrame, batch_id: str) -> None:
        if batch_id in self.result.loads():
            # A replayed batch is already written, but must still execute to commit its state.
            first_seen_df.write.format("noop").mode("append").save()
        self.result.append(first_seen_df, batch_id)
