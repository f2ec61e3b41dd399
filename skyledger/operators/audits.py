"""Data quality checks for the mart and the booking store. Each returns a DataFrame of results."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from skyledger import schemas
from skyledger.functions.arithmetic import mean, to_money, percent, ratio
from skyledger.functions.expressions import named_columns, is_in, quoted
from skyledger.functions.flights import (
    CALENDAR_FIELDS,
    LATE_THRESHOLD_MINUTES,
    ROUTE_FIELD,
)
from skyledger.operators.conforming import FLIGHT_KEY
from skyledger.operators.dimensions import TIER_SHARES
from skyledger.operators.flights import AIRPORT_PAIR
from skyledger.operators.joins import flag_matching_keys, cross_join_summaries

_DATE_RANGE_AGGS = {
    "first_flight_date": "min(flight_date)",
    "last_flight_date": "max(flight_date)",
}

_MISSING_VALUE_CONDITIONS = {
    "missing_flight_dates": "flight_date IS NULL",
    "missing_carriers": "carrier_code IS NULL",
    "missing_origins": "origin_airport IS NULL",
    "missing_destinations": "destination_airport IS NULL",
}

# Bad source data cannot cause these errors: they indicate an incorrect table build or load.
STAGING_ERROR_CONDITIONS = {
    f"inconsistent_{event}_delay_flags": f"is_{event}_delayed_15 AND {event}_delay < {LATE_THRESHOLD_MINUTES}"
    for event in ("departure", "arrival")
}

DERIVED_COLUMN_ERROR_CONDITIONS = {
    "invalid_flight_years": f"flight_year != {CALENDAR_FIELDS['flight_year']}",
    "invalid_flight_months": f"flight_month != {CALENDAR_FIELDS['flight_month']}",
    "invalid_day_of_week_numbers": f"day_of_week_number != {CALENDAR_FIELDS['day_of_week_number']}",
    "out_of_range_day_numbers": "day_of_week_number NOT BETWEEN 0 AND 6",
    "out_of_range_months": "flight_month NOT BETWEEN 1 AND 12",
    "inconsistent_routes": f"route IS DISTINCT FROM {ROUTE_FIELD['route']}",
}


def _count_if_exprs(conditions: Mapping[str, str]) -> dict[str, str]:
    return {name: f"count_if({condition})" for name, condition in conditions.items()}


_FLIGHTS_PROFILE_AGGS = {
    "total_flights": "count(*)",
    "distinct_flight_ids": "count(DISTINCT flight_id)",
    "minimum_flight_id": "min(flight_id)",
    "maximum_flight_id": "max(flight_id)",
    "unused_flight_ids": (
        "coalesce(max(flight_id) - min(flight_id) + 1 - count(DISTINCT flight_id), 0)"
    ),
    **_DATE_RANGE_AGGS,
    "missing_flight_ids": "count_if(flight_id IS NULL)",
    **_count_if_exprs(_MISSING_VALUE_CONDITIONS),
    "missing_routes": "count_if(origin_airport IS NULL OR destination_airport IS NULL)",
}


def audit_staging(staging: DataFrame) -> DataFrame:
    """Summarize staging coverage, nulls, out-of-range values and delay flag errors in one row."""
    anomaly_conditions = {
        **_MISSING_VALUE_CONDITIONS,
        "missing_flight_numbers": "flight_number IS NULL",
        "negative_distance_records": "distance < 0",
        "negative_scheduled_elapsed_records": "scheduled_elapsed_time < 0",
        "negative_actual_elapsed_records": "actual_elapsed_time < 0",
        "negative_air_time_records": "air_time < 0",
        "invalid_departure_hours": "departure_hour NOT BETWEEN 0 AND 23",
        "invalid_nonnegative_departure_delays": "departure_delay_nonnegative < 0",
        "invalid_nonnegative_arrival_delays": "arrival_delay_nonnegative < 0",
        **STAGING_ERROR_CONDITIONS,
    }
    # Pre-aggregate: two distinct counts on the full table would make Spark expand each row 3x.
    carrier_route_stats = staging.groupBy("carrier_code", "route").agg(
        *named_columns(
            total_rows="count(*)",
            **_DATE_RANGE_AGGS,
            **_count_if_exprs(anomaly_conditions),
        )
    )
    return carrier_route_stats.agg(
        *named_columns(
            total_rows="coalesce(sum(total_rows), 0)",
            first_flight_date="min(first_flight_date)",
            last_flight_date="max(last_flight_date)",
            total_carriers="count(DISTINCT carrier_code)",
            total_routes="count(DISTINCT route)",
            **{name: f"coalesce(sum({name}), 0)" for name in anomaly_conditions},
        )
    )


def profile_flights(flights: DataFrame) -> DataFrame:
    """Summarize the row count, ID range and gaps, date range and null key fields in one row."""
    return flights.agg(*named_columns(**_FLIGHTS_PROFILE_AGGS))


def audit_flights_build(staging: DataFrame, flights: DataFrame) -> DataFrame:
    """Profile a new flights table, validate derived columns and reconcile its count with staging."""
    summary = cross_join_summaries(
        flights.agg(
            *named_columns(
                **_FLIGHTS_PROFILE_AGGS,
                **_count_if_exprs(DERIVED_COLUMN_ERROR_CONDITIONS),
            )
        ),
        staging.agg(*named_columns(staging_rows="count(*)")),
    )
    return summary.selectExpr(
        "*", "staging_rows - total_flights AS row_count_difference"
    )


def commercial_coverage(commercial_flights: DataFrame) -> DataFrame:
    """Summarize flights, routes, carriers and dates by month, with the grand total as month 0."""
    monthly_stats = commercial_flights.groupBy(
        *named_columns(
            month="month(flight_date)", pair=f"struct({', '.join(AIRPORT_PAIR)})"
        ),
        "carrier_code",
    ).agg(*named_columns(flights="count(*)", **_DATE_RANGE_AGGS))
    # Ensure the grand total row exists even when the input is empty.
    total_placeholder = commercial_flights.sparkSession.sql("SELECT 0 AS flight_month")
    return (
        monthly_stats.selectExpr("explode(array(0, month)) AS flight_month", "*")
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("flight_month")
        .agg(
            *named_columns(
                commercial_flights="coalesce(sum(flights), 0)",
                total_routes="count(DISTINCT pair)",
                total_carriers="count(DISTINCT carrier_code)",
                first_date="min(first_flight_date)",
                last_date="max(last_flight_date)",
            )
        )
    )


def audit_fare_sales(sales: DataFrame, commercial_flights: DataFrame) -> DataFrame:
    """Summarize a sales import's counts, invalid capacities and unmatched records in one row."""
    invalid_capacity = (
        "passengers > seat_capacity OR passengers < 0 OR seat_capacity < 0"
    )
    counts_by_flight = sales.groupBy("flight_id").agg(
        *named_columns(records="count(*)", impossible=f"count_if({invalid_capacity})")
    )
    totals = flag_matching_keys(
        counts_by_flight, commercial_flights.select("flight_id"), "is_commercial"
    ).agg(
        *named_columns(
            total_sales_records="coalesce(sum(records), 0)",
            distinct_flights="count(flight_id)",
            invalid_capacity_records="coalesce(sum(impossible), 0)",
            unmatched_flights="coalesce(sum(records) FILTER (WHERE NOT is_commercial), 0)",
        )
    )
    fare_class_count = (
        sales.selectExpr("count(DISTINCT fare_class)").scalar().alias("fare_classes")
    )
    return totals.select(*totals.columns[:2], fare_class_count, *totals.columns[2:])


def summarize_sales_by_class(sales: DataFrame) -> DataFrame:
    """Return control totals per fare class, with passenger-weighted and unweighted mean fares."""
    return sales.groupBy("fare_class").agg(
        *named_columns(
            passengers="sum(passengers)",
            revenue=to_money("sum(ticket_revenue)"),
            weighted_average_fare=ratio("sum(ticket_revenue)", "sum(passengers)"),
            average_fare=mean("average_fare"),
        )
    )


def audit_economics(economics: DataFrame) -> DataFrame:
    """Summarize ID uniqueness, null metrics, invalid load factors and control totals in one row."""
    metrics = (
        "ticket_revenue",
        "estimated_operating_cost",
        "estimated_profit",
        "load_factor",
    )
    return economics.agg(
        *named_columns(
            total_flights="count(*)",
            distinct_flight_ids="count(DISTINCT flight_id)",
            null_economics_records=f"count_if({' OR '.join(f'{metric} IS NULL' for metric in metrics)})",
            invalid_load_factor_records="count_if(load_factor NOT BETWEEN 0 AND 1)",
            total_revenue=to_money("sum(ticket_revenue)"),
            total_cost=to_money("sum(estimated_operating_cost)"),
            total_profit=to_money("sum(estimated_profit)"),
            overall_profit_margin_pct=percent(
                "sum(estimated_profit)", "sum(ticket_revenue)"
            ),
            average_load_factor_pct=percent("sum(load_factor)", "count(load_factor)"),
        )
    )


def tier_distribution(customers: DataFrame) -> DataFrame:
    """Count customers per loyalty tier, including empty known tiers and unrecognized tiers."""
    known_tiers = customers.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(quoted, TIER_SHARES))})) AS loyalty_tier, 0 AS one"
    )
    return (
        customers.selectExpr("loyalty_tier", "1 AS one")
        .unionByName(known_tiers)
        .groupBy("loyalty_tier")
        .agg(
            *named_columns(
                is_known=is_in("loyalty_tier", TIER_SHARES), total_customers="sum(one)"
            )
        )
    )


def find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Return duplicate flight keys with counts of rows (``copies``) and distinct ``versions``."""
    versions = flights.groupBy(*schemas.OPS_RECORD.names).agg(
        *named_columns(
            lowest="min(flight_id)", highest="max(flight_id)", copies="count(*)"
        )
    )
    return (
        versions.groupBy(*FLIGHT_KEY)
        .agg(
            *named_columns(
                first_flight_id="min(lowest)",
                last_flight_id="max(highest)",
                copies="sum(copies)",
                versions="count(*)",
            )
        )
        .filter("copies > 1")
        .select("first_flight_id", "last_flight_id", *FLIGHT_KEY, "copies", "versions")
    )


def audit_booking_consistency(
    bookings: DataFrame, flights: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the booking count and affected revenue for each type of anomaly found.

    These bookings violate no constraint and are still included in reports.
    """
    anomaly_conditions = {
        "cancelled_flight": "cancelled",
        "booked_after_flight": "booking_date > flight_date",
        "booked_before_signup": "booking_date < signup_date",
        "no_positive_price": "ticket_price <= 0",
    }
    finding_exprs = ", ".join(
        f"IF({condition}, {quoted(name)}, NULL)"
        for name, condition in anomaly_conditions.items()
    )
    return (
        bookings.join(flights, "flight_id", "left")
        .join(customers, "customer_id", "left")
        .filter(" OR ".join(anomaly_conditions.values()))
        .selectExpr(f"explode(array({finding_exprs})) AS finding", "ticket_price")
        .filter("finding IS NOT NULL")
        .groupBy("finding")
        .agg(
            *named_columns(
                total_bookings="count(*)", total_revenue=to_money("sum(ticket_price)")
            )
        )
    )


def find_duplicate_bookings(bookings: DataFrame) -> DataFrame:
    """Find bookings that differ only by ID, with the excess revenue added by the duplicates."""
    dedup_columns = [name for name in schemas.BOOKINGS.names if name != "booking_id"]
    return (
        bookings.groupBy(*dedup_columns)
        .agg(*named_columns(first_booking_id="min(booking_id)", copies="count(*)"))
        .filter("copies > 1")
        .selectExpr(
            "first_booking_id",
            *dedup_columns,
            "copies",
            f"{to_money('(copies - 1) * ticket_price')} AS surplus_revenue",
        )
    )
