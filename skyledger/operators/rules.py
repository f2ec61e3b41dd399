"""Constraint definitions for the mart and booking store tables."""

from skyledger import schemas
from skyledger.operators.conforming import REQUIRED_COLUMNS
from skyledger.operators.constraints import (
    Check,
    TableConstraints,
    ForeignKey,
    allowed_values,
    max_length,
    nonnegative,
    not_null,
)
from skyledger.operators.fare_sales import FARE_CLASS_NAMES, SALES_KEY

FLIGHTS_CONSTRAINTS = TableConstraints(
    primary_key=["flight_id"],
    checks=[
        *not_null("flight_id"),
        *max_length(
            carrier_code=10,
            tail_number=20,
            origin_airport=10,
            destination_airport=10,
            cancellation_code=5,
        ),
    ],
)

FARE_SALES_CONSTRAINTS = TableConstraints(
    primary_key=SALES_KEY,
    foreign_keys=[ForeignKey("flight_id", "commercial_flights", "flight_id")],
    checks=[
        *not_null(*schemas.FARE_SALES.names),
        *max_length(fare_class=30),
        allowed_values("fare_class", FARE_CLASS_NAMES),
        *nonnegative("seat_capacity", "passengers", "average_fare", "ticket_revenue"),
        Check("within_capacity", "passengers", "passengers > seat_capacity"),
    ],
)

MART_CONSTRAINTS = {
    "flights": FLIGHTS_CONSTRAINTS,
    "flight_fare_sales": FARE_SALES_CONSTRAINTS,
}

STORE_CONSTRAINTS = {
    "ops_flights": TableConstraints(
        primary_key=["flight_id"],
        foreign_keys=[
            ForeignKey("origin", "airports", "airport_code"),
            ForeignKey("dest", "airports", "airport_code"),
            ForeignKey("tail_number", "aircraft", "tail_number"),
        ],
        checks=[
            *not_null(*REQUIRED_COLUMNS),
            *max_length(
                reporting_airline=5,
                flight_number=10,
                tail_number=10,
                origin=3,
                dest=3,
                cancellation_code=1,
            ),
        ],
    ),
    "aircraft": TableConstraints(
        primary_key=["tail_number"],
        checks=max_length(tail_number=10, manufacturer=50, model=50),
    ),
    "customers": TableConstraints(
        primary_key=["customer_id"],
        checks=[
            *not_null("loyalty_tier"),
            *max_length(first_name=50, last_name=50, email=150, loyalty_tier=20),
        ],
    ),
    "ticket_classes": TableConstraints(
        primary_key=["class_id"],
        checks=[
            *not_null("class_name", "price_multiplier"),
            *max_length(class_name=30),
        ],
    ),
    "bookings": TableConstraints(
        primary_key=["booking_id"],
        foreign_keys=[
            ForeignKey("flight_id", "ops_flights", "flight_id"),
            ForeignKey("customer_id", "customers", "customer_id"),
            ForeignKey("class_id", "ticket_classes", "class_id"),
        ],
        checks=not_null(
            "flight_id", "customer_id", "class_id", "ticket_price", "booking_date"
        ),
    ),
}

# Column length limits of the airport dimension, checked against its source data.
AIRPORT_SOURCE_CONSTRAINTS = TableConstraints(
    checks=max_length(name=150, city=100, subd=2)
)
