"""Inspect downloaded ZIP archives and merge the CSV extracts they contain."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger import schemas
from skyledger.functions.expressions import (
    with_columns,
    case_when,
    named_columns,
    quoted,
)
from skyledger.sources import deliveries
from skyledger.sources.scratch import materialize
from skyledger.sources.unpacking import OK

EXTRACT_HEADERS = [name.upper() for name in schemas.EXTRACTS.names]

# Spark's CSV reader is limited to 20,480 columns. This many names indicates missing header rows.
MAX_COLUMNS = 20_000


@dataclass(frozen=True)
class MergedArchives:
    """The merged ``records`` of all archives and the per-archive ``outcomes``.

    ``outcomes`` holds each archive's ``status``, its record count (``records``), and the number of
    replacement characters substituted for invalid UTF-8 bytes (``replaced_chars``).
    """

    records: DataFrame
    outcomes: DataFrame

    @property
    def skipped(self) -> DataFrame:
        """The archives that could not be merged, with the reason in ``status``."""
        return self.outcomes.filter(col("status") != OK).select(
            "archive_name", "status"
        )


def list_archive_contents(archives_df: DataFrame, sample_rows: int = 5) -> DataFrame:
    """List each CSV member with its header and sample records, plus one row per invalid archive."""
    members_df = materialize(deliveries.list_archive_members(archives_df, sample_rows))
    return flag_header_drift(members_df).selectExpr(
        "archive_name",
        "member_position",
        "member_name",
        "status",
        "array_size(header) AS column_count",
        "header",
        "sample",
        "header_differs",
    )


def flag_header_drift(members_df: DataFrame) -> DataFrame:
    """Add ``header_differs``: whether column names or order differ from the first readable member."""
    first_header = (
        members_df.filter(col("status") == OK)
        .selectExpr("min_by(header, struct(archive_name, member_position))")
        .scalar()
    )
    return members_df.withColumn("header_differs", col("header") != first_header)


def merge_archives(
    archives_df: DataFrame, further_columns: bool = True
) -> MergedArchives:
    """Merge the first ``.csv`` member of every archive, matching columns by name.

    Records contain ``archive_name`` and the extract columns as raw strings under their uppercase
    headers. If ``further_columns`` is true, all other named columns from any file are appended. An
    archive yields no records if any part of it is corrupt or its member has an unterminated quote.
    """
    delivery = deliveries.unpack_archives(archives_df)
    headers = EXTRACT_HEADERS + (
        _get_extra_headers(delivery.files) if further_columns else []
    )
    fields = [f"field_{position}" for position in range(len(headers))]
    records_df = delivery.records(headers, fields)
    return MergedArchives(
        records=records_df.select("source", *fields).toDF(
            *_disambiguate_column_names(["archive_name", *headers])
        ),
        outcomes=delivery.files.withColumnRenamed("source", "archive_name").drop(
            "header"
        ),
    )


def compare_deliveries(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Diff the records of each current archive against the previous archive with the same name.

    Records are compared as raw strings, ignoring order and counting duplicates. ``status`` is the
    first match among ``no_records``, ``new``, ``repaired`` (the previous archive had no records),
    ``unchanged`` and ``restated``. ``reason`` explains why an archive has no records.
    """
    previous = merge_archives(
        previous_df.join(current_df, "archive_name", "left_semi"), further_columns=False
    )
    current = merge_archives(current_df, further_columns=False)
    previous_counts_df = previous.outcomes.selectExpr(
        "archive_name", "records AS earlier"
    )
    redelivered_df = current.records.join(
        previous_counts_df, "archive_name", "left_semi"
    )
    removed_counts_df = (
        with_columns(previous.records, lost="1")
        .unionByName(with_columns(redelivered_df, lost="-1"))
        .groupBy(*current.records.columns)
        .agg(*named_columns(lost="sum(lost)"))
        .groupBy("archive_name")
        .agg(*named_columns(removed="sum(greatest(lost, 0))"))
    )
    diff_df = with_columns(
        current.outcomes.join(previous_counts_df, "archive_name", "left").join(
            removed_counts_df, "archive_name", "left"
        ),
        delivered_records="records",
        earlier_records="coalesce(earlier, 0)",
        added_records="records - coalesce(earlier, 0) + coalesce(removed, 0)",
        removed_records="coalesce(removed, 0)",
        reason=f"IF(records > 0, NULL, IF(status = {quoted(OK)}, 'header_only', status))",
    )
    status_conditions = {
        "no_records": "records = 0",
        "new": "earlier IS NULL",
        "repaired": "earlier = 0",
        "unchanged": "added_records + removed_records = 0",
    }
    status_expr = case_when(
        ((condition, quoted(name)) for name, condition in status_conditions.items()),
        "'restated'",
    )
    count_cols = (
        f"{prefix}_records" for prefix in ("delivered", "earlier", "added", "removed")
    )
    return diff_df.selectExpr(
        "archive_name", f"{status_expr} AS status", *count_cols, "reason"
    )


def _get_extra_headers(files_df: DataFrame) -> list[str]:
    headers_df = files_df.filter(col("status") == OK).selectExpr(
        "explode(header) AS name"
    )
    headers_df = headers_df.filter("trim(name) != ''").distinct()
    headers = [
        name for (name,) in headers_df.orderBy("name").limit(MAX_COLUMNS + 1).collect()
    ]
    if len(headers) > MAX_COLUMNS:
        raise ValueError(f"the archives name more than {MAX_COLUMNS} different columns")
    return [name for name in headers if name not in EXTRACT_HEADERS]


def _disambiguate_column_names(names: list[str]) -> list[str]:
    """Append underscores to names that would collide under Spark's case-insensitive resolution."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())
