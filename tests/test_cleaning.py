from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from skyledger import schemas
from skyledger.operators.cleaning import Spellings, clean_extracts
from skyledger.plans.exports import export_cleaned_extracts
from skyledger.plans.mart import Mart, load_staging
from skyledger.sources.csv_files import read_csv
from tests.odd_tables import NO_BREAK_SPACE
from tests.support import collect_sorted_rows, table

SUNDAY = date(2024, 1, 7)


@pytest.mark.parametrize(
    ("header", "column", "cases"),
    [
        (
            "fl_date",
            "flight_date",
            {
                **dict.fromkeys(
                    ["1/7/2024 12:00:00 AM", "01/07/2024", "\t2024-01-07"], SUNDAY
                ),
                **dict.fromkeys(
                    ["junk", "2024-02-30", "2024", "7/1/24", "2024-01-07x", ""]
                ),
            },
        ),
        (
            "tail_num",
            "tail_number",
            {" N1 ": "N1", f"\tn1{NO_BREAK_SPACE}": "n1", " a\nb ": "a\nb", "  ": None},
        ),
        (
            "crs_dep_time",
            "departure_hour",
            {
                "0830": 8,
                "830.0": 8,
                "5": 0,
                "2400": 24,
                "-5": -1,
                "830.5": None,
                "x": None,
            },
        ),
        (
            "distance",
            "distance",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "99999999.994": Decimal("99999999.99"),
                **dict.fromkeys(["99999999.995", "1e3", "1,204", "NaN", "."]),
            },
        ),
        (
            "arr_delay",
            "is_arrival_delayed_15",
            {"-5": False, "14": False, "15": True, "": False, "NaN": False},
        ),
        (
            "cancelled",
            "cancelled",
            {
                "0.00": False,
                "1.00": True,
                "2": True,
                "-1": True,
                "0.5": False,
                "yes": False,
            },
        ),
    ],
)
def test_values_are_parsed_leniently(spark, header, column, cases):
    extracts_df = table(
        spark, schemas.EXTRACTS, [{header: raw_value} for raw_value in cases]
    )
    cleaned_df = clean_extracts(extracts_df.selectExpr("*", f"{header} AS delivered"))
    assert dict(collect_sorted_rows(cleaned_df, "delivered", column)) == cases


def test_merged_csv_is_cleaned_and_staged_with_unknown_columns_passed_through(
    spark, tmp_path
):
    headers = ["Gate.No", *(name.upper() for name in reversed(schemas.EXTRACTS.names))]
    (tmp_path / "merged.csv").write_text(
        ",".join(headers) + "\n B7 " + "," * 23 + "1/7/2024\n"
    )
    output_path = str(tmp_path / "cleaned")
    mart = Mart(spark, tmp_path / "mart")

    for _ in range(2):
        rows_written = export_cleaned_extracts(
            read_csv(spark, str(tmp_path / "merged.csv")), output_path
        )
        cleaned_df = read_csv(spark, output_path, schemas.CLEANED_FLIGHTS)
        checks = load_staging(mart, cleaned_df)

    assert (rows_written, checks.total_rows, checks.first_flight_date) == (1, 1, SUNDAY)
    assert collect_sorted_rows(cleaned_df, "`Gate.No`") == [(" B7 ",)]
    assert mart.staging.read().schema == schemas.CLEANED_FLIGHTS


def test_missing_input_fails(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "missing.csv"))


def test_null_tokens_and_date_formats_are_configurable(spark):
    raw_values = {
        "2024/01/07 8:30": "NA",
        "7.1.2024": "NA ",
        "2024-01-07": "na",
        "7x1x2024": "",
    }
    rows = [
        {"fl_date": raw_date, "tail_num": raw_tail}
        for raw_date, raw_tail in raw_values.items()
    ]
    extracts_df = table(spark, schemas.EXTRACTS, rows)

    def collect_cleaned(*args):
        return (
            clean_extracts(extracts_df, *args)
            .select("flight_date", "tail_number")
            .collect()
        )

    custom_format = Spellings(("NA", "NULL"), ("yyyy/MM/dd", "d.M.yyyy"))
    assert collect_cleaned() == [
        (None, "NA"),
        (None, "NA"),
        (SUNDAY, "na"),
        (None, None),
    ]
    assert collect_cleaned(custom_format) == [
        (SUNDAY, None),
        (SUNDAY, "NA"),
        (None, "na"),
        (None, None),
    ]
    with pytest.raises(ValueError, match="cannot read dates"):
        collect_cleaned(Spellings(date_formats=("d MMM yy",)))
