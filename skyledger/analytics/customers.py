"""Customer booking and spending reports.

Bookings are aggregated per customer before any join, so an account with a large share of the
bookings does not skew the join.
"""

from pyspark.sql import DataFrame

from skyledger.analytics.views import View
from skyledger.functions.arithmetic import MONEY_TYPE, to_money, ratio
from skyledger.functions.expressions import named_columns

CUSTOMER_LIFETIME_VALUE = View(
    "vw_customer_ltv",
    f"""
    WITH bought AS (
        SELECT customer_id, count(*) AS bookings, sum(ticket_price) AS spend,
               min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date
        FROM {{bookings}}
        GROUP BY customer_id
    )
    SELECT customer_id, loyalty_tier,
           coalesce(bookings, 0) AS total_bookings,
           {to_money("coalesce(spend, 0)")} AS total_spend,
           first_booking_date, last_booking_date
    FROM {{customers}} LEFT JOIN bought USING (customer_id)
    """,
)


def customer_lifetime_value(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return bookings, spend and active period per customer, including those with no bookings."""
    return CUSTOMER_LIFETIME_VALUE.over(customers=customers, bookings=bookings)


def repeat_customers(bookings: DataFrame) -> DataFrame:
    """Return customers who booked at least two distinct flights, regardless of seat count."""
    return (
        bookings.groupBy("customer_id")
        .agg(
            *named_columns(
                distinct_flights="count(DISTINCT flight_id)", total_bookings="count(*)"
            )
        )
        .filter("distinct_flights >= 2")
    )


def loyalty_spending(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return members, buyers, bookings and spend per member for each loyalty tier."""
    return (
        customer_lifetime_value(customers, bookings)
        .groupBy("loyalty_tier")
        .agg(
            *named_columns(
                members="count(*)",
                buyers="count_if(total_bookings > 0)",
                total_bookings="sum(total_bookings)",
                total_spend=to_money("sum(total_spend)"),
                spend_per_member=ratio("sum(total_spend)", "count(*)", MONEY_TYPE),
            )
        )
    )
