"""Schemas and source-to-target column mappings for the data mart and the booking store."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
SMALLINT = ShortType()
STRING = StringType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(struct: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to types that can be unpacked into ``schema``."""
    return {field.name: field.dataType for field in struct}


# Data mart

ARCHIVES = schema(archive_name=STRING, content=BinaryType())

# Column mapping for on-time extracts: (source header, cleaned name, cleaned type).
EXTRACT_COLUMNS = (
    ("fl_date", "flight_date", DATE),
    ("op_unique_carrier", "carrier_code", STRING),
    ("tail_num", "tail_number", STRING),
    ("op_carrier_fl_num", "flight_number", INT),
    ("origin_airport_id", "origin_airport_id", INT),
    ("origin", "origin_airport", STRING),
    ("dest_airport_id", "destination_airport_id", INT),
    ("dest", "destination_airport", STRING),
    ("crs_dep_time", "scheduled_departure_time", INT),
    ("dep_time", "actual_departure_time", INT),
    ("dep_delay", "departure_delay", DecimalType(10, 2)),
    ("dep_delay_new", "departure_delay_nonnegative", DecimalType(10, 2)),
    ("crs_arr_time", "scheduled_arrival_time", INT),
    ("arr_time", "actual_arrival_time", INT),
    ("arr_delay", "arrival_delay", DecimalType(10, 2)),
    ("arr_delay_new", "arrival_delay_nonnegative", DecimalType(10, 2)),
    ("cancelled", "cancelled", BOOLEAN),
    ("cancellation_code", "cancellation_code", STRING),
    ("diverted", "diverted", BOOLEAN),
    ("crs_elapsed_time", "scheduled_elapsed_time", DecimalType(10, 2)),
    ("actual_elapsed_time", "actual_elapsed_time", DecimalType(10, 2)),
    ("air_time", "air_time", DecimalType(10, 2)),
    ("distance", "distance", DecimalType(10, 2)),
)

EXTRACTS = schema(**{header: STRING for header, _, _ in EXTRACT_COLUMNS})

FLIGHT_RECORD = schema(**{name: data_type for _, name, data_type in EXTRACT_COLUMNS})

CLEANED_FLIGHTS = schema(
    **get_column_types(FLIGHT_RECORD),
    route=STRING,
    departure_hour=INT,
    is_arrival_delayed_15=BOOLEAN,
    is_departure_delayed_15=BOOLEAN,
)

CALENDAR = schema(
    flight_year=INT, flight_month=INT, day_of_week_number=INT, day_of_week_name=STRING
)

KEYED_FLIGHTS = schema(
    flight_id=BIGINT, **get_column_types(CLEANED_FLIGHTS), **get_column_types(CALENDAR)
)

# Typed flights with externally assigned keys: no derived columns, and BIGINT airport IDs.
FLIGHTS = schema(
    flight_id=BIGINT,
    **(
        get_column_types(FLIGHT_RECORD)
        | {"origin_airport_id": BIGINT, "destination_airport_id": BIGINT}
    ),
)

FARE_SALES = schema(
    flight_id=BIGINT,
    fare_class=STRING,
    seat_capacity=INT,
    passengers=INT,
    average_fare=DecimalType(10, 2),
    ticket_revenue=DecimalType(14, 2),
)

FLIGHT_ECONOMICS = schema(
    flight_id=BIGINT,
    flight_date=DATE,
    **get_column_types(CALENDAR),
    carrier_code=STRING,
    flight_number=INT,
    origin_airport=STRING,
    destination_airport=STRING,
    route=STRING,
    distance=DecimalType(10, 2),
    departure_delay=DecimalType(10, 2),
    arrival_delay=DecimalType(10, 2),
    is_departure_delayed_15=BOOLEAN,
    is_arrival_delayed_15=BOOLEAN,
    seat_capacity=INT,
    passengers=BIGINT,
    ticket_revenue=DecimalType(14, 2),
    revenue_per_passenger=DecimalType(14, 2),
    load_factor=DecimalType(10, 4),
    estimated_operating_cost=DecimalType(14, 2),
    estimated_profit=DecimalType(14, 2),
    profit_margin=DecimalType(10, 4),
    revenue_per_mile=DecimalType(12, 4),
    revenue_per_available_seat_mile=DecimalType(12, 4),
)

# Booking store

MONTHLY_FILES = schema(file_name=STRING, content=STRING)

STAGED_FLIGHTS = schema(
    flightdate=DATE,
    reporting_airline=STRING,
    tail_number=STRING,
    flight_number_reporting_airline=STRING,
    origin=STRING,
    dest=STRING,
    crsdeptime=SMALLINT,
    deptime=SMALLINT,
    depdelayminutes=DecimalType(6, 1),
    crsarrtime=SMALLINT,
    arrtime=SMALLINT,
    arrdelayminutes=DecimalType(6, 1),
    cancelled=DecimalType(2, 1),
    cancellationcode=STRING,
    diverted=DecimalType(2, 1),
    distance=DecimalType(8, 1),
    airtime=DecimalType(6, 1),
    crselapsedtime=DecimalType(6, 1),
    actualelapsedtime=DecimalType(6, 1),
)

# Column mapping for monthly files and staged rows: (source header, target name, target type).
MONTHLY_COLUMNS = (
    ("flightdate", "flight_date", DATE),
    ("reporting_airline", "reporting_airline", STRING),
    ("flight_number_reporting_airline", "flight_number", STRING),
    ("tail_number", "tail_number", STRING),
    ("origin", "origin", STRING),
    ("dest", "dest", STRING),
    ("crsdeptime", "crs_dep_time", SMALLINT),
    ("deptime", "dep_time", SMALLINT),
    ("depdelayminutes", "dep_delay_minutes", DecimalType(6, 1)),
    ("crsarrtime", "crs_arr_time", SMALLINT),
    ("arrtime", "arr_time", SMALLINT),
    ("arrdelayminutes", "arr_delay_minutes", DecimalType(6, 1)),
    ("cancelled", "cancelled", BOOLEAN),
    ("cancellationcode", "cancellation_code", STRING),
    ("diverted", "diverted", BOOLEAN),
    ("distance", "distance", DecimalType(8, 1)),
    ("airtime", "air_time", DecimalType(6, 1)),
    ("crselapsedtime", "crs_elapsed_time", DecimalType(6, 1)),
    ("actualelapsedtime", "actual_elapsed_time", DecimalType(6, 1)),
)

OPS_RECORD = schema(**{name: data_type for _, name, data_type in MONTHLY_COLUMNS})

OPS_FLIGHTS = schema(flight_id=BIGINT, **get_column_types(OPS_RECORD))

AIRPORT_SOURCE = schema(
    code=STRING,
    name=STRING,
    city=STRING,
    subd=STRING,
    country=STRING,
    lat=DoubleType(),
    lon=DoubleType(),
)

AIRPORTS = schema(
    airport_code=STRING,
    airport_name=STRING,
    city=STRING,
    state=STRING,
    latitude=DecimalType(9, 6),
    longitude=DecimalType(9, 6),
)

AIRCRAFT = schema(
    tail_number=STRING,
    manufacturer=STRING,
    model=STRING,
    seat_capacity=INT,
    year_manufactured=INT,
)

TICKET_CLASSES = schema(
    class_id=BIGINT, class_name=STRING, price_multiplier=DecimalType(4, 2)
)

CUSTOMERS = schema(
    customer_id=BIGINT,
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    signup_date=DATE,
    loyalty_tier=STRING,
)

BOOKINGS = schema(
    booking_id=BIGINT,
    flight_id=BIGINT,
    customer_id=BIGINT,
    class_id=BIGINT,
    ticket_price=DecimalType(8, 2),
    booking_date=DATE,
)
