"""Schema definitions for the carrier's tables.

Units are pounds, miles, inches, cubic feet, gallons, dollars and degrees. Timestamps are instants.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(StringType())
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP = TimestampType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# The shipment data contract agreed with upstream producers.
SHIPMENT_RECORD = _build_schema(
    StructField("shipment_id", _STRING, nullable=False),
    customer_id=_STRING,
    service_level=_STRING,
    weight=_DOUBLE,
    dimensions=_STRING,
    origin_address=_STRING,
    destination_address=_STRING,
    shipment_date=_TIMESTAMP,
    delivery_date=_TIMESTAMP,
    promised_delivery_date=_TIMESTAMP,
    distance_miles=_DOUBLE,
    vehicle_type=_STRING,
    vehicle_max_weight=_DOUBLE,
    vehicle_max_volume=_DOUBLE,
    length=_DOUBLE,
    width=_DOUBLE,
    height=_DOUBLE,
    weather_condition=_STRING,
    destination_lat=_DOUBLE,
    destination_lon=_DOUBLE,
    declared_value=_DOUBLE,
    fragile=_BOOLEAN,
    hazmat_class=_STRING,
    revenue=_DOUBLE,
    cost=_DOUBLE,
)

# One row per exported shipment version: the contract columns plus those added by the export.
SHIPMENTS = _build_schema(
    *SHIPMENT_RECORD,
    origin_region=_STRING,
    destination_region=_STRING,
    origin_lat=_DOUBLE,
    origin_lon=_DOUBLE,
    route_id=_STRING,
    price=_DOUBLE,
    has_export_license=_BOOLEAN,
    commodity_code=_STRING,
    record_id=_LONG,
)

TRACKING_EVENTS = _build_schema(
    event_id=_LONG,
    shipment_id=_STRING,
    event_timestamp=_TIMESTAMP,
    status=_STRING,
    location_id=_STRING,
    promised_delivery_hours=_DOUBLE,
    elapsed_hours=_DOUBLE,
    promised_delivery_time=_TIMESTAMP,
)

STATUS_MESSAGES = _build_schema(
    message_id=_LONG, received_at=_TIMESTAMP, payload=_STRING
)

# Schema of a status message's JSON payload.
STATUS_PAYLOAD = _build_schema(
    vehicle_id=_STRING,
    service_level_id=_STRING,
    current_status_time=_STRING,
    expected_status_time=_STRING,
)

TRIPS = _build_schema(
    trip_id=_LONG,
    vehicle_id=_STRING,
    driver_id=_LONG,
    trip_date=_DATE,
    drive_start_time=_TIMESTAMP,
    drive_end_time=_TIMESTAMP,
    vehicle_type=_STRING,
    route_type=_STRING,
    miles=_DOUBLE,
    fuel_used=_DOUBLE,
    fuel_price_per_gallon=_DOUBLE,
    total_weight=_DOUBLE,
    avg_speed=_DOUBLE,
    route_elevation_change=_DOUBLE,
    route_efficiency=_DOUBLE,
    idle_time=_DOUBLE,
    delivery_time_vs_estimate=_DOUBLE,
    hard_brakes=_INT,
    hard_accels=_INT,
    speeding_events=_INT,
    odometer=_DOUBLE,
    vehicle_age=_DOUBLE,
    last_service_date=_DATE,
    last_service_type=_STRING,
    miles_until_next_service=_DOUBLE,
)

INCIDENTS = _build_schema(
    incident_id=_LONG,
    shipment_id=_STRING,
    reported_at=_TIMESTAMP,
    incident_type=_STRING,
    region=_STRING,
    origin_region=_STRING,
    destination_region=_STRING,
    route_id=_STRING,
    severity=_DOUBLE,
    cost=_DOUBLE,
    claim_type=_STRING,
    root_cause=_STRING,
    claim_amount=_DOUBLE,
    description=_STRING,
)

FEEDBACK = _build_schema(
    feedback_id=_LONG,
    shipment_id=_STRING,
    submitted_at=_TIMESTAMP,
    service_level=_STRING,
    rating=_DOUBLE,
    delivery_time_vs_expected=_DOUBLE,
    complaint=_BOOLEAN,
    is_damaged=_INT,
    contact_count=_INT,
    remarks=_STRING,
)

CUSTOMER_CONTRACTS = _build_schema(
    contract_id=_LONG,
    customer_id=_STRING,
    min_shipments=_INT,
    target_discount=_DOUBLE,
    preferred_service=_STRING,
)

WORK_SHIFTS = _build_schema(
    shift_id=_LONG,
    employee_id=_LONG,
    facility_id=_STRING,
    shift_date=_DATE,
    availability_type=_STRING,
    estimated_hours=_DOUBLE,
    forecasted_units=_DOUBLE,
    units_processed=_DOUBLE,
    labor_hours=_DOUBLE,
    overtime_hours=_DOUBLE,
)

INVENTORY_USAGE = _build_schema(
    entry_id=_LONG,
    product_id=_LONG,
    warehouse_id=_STRING,
    usage_date=_DATE,
    daily_usage=_DOUBLE,
    current_quantity=_DOUBLE,
)

CITY_WEATHER = _build_schema(
    report_id=_LONG, city=_STRING, weather_date=_DATE, weather_condition=_STRING
)

FACILITIES = _build_schema(
    facility_id=_STRING,
    facility_type=_STRING,
    city=_STRING,
    facility_lat=_DOUBLE,
    facility_lon=_DOUBLE,
)

OPERATING_RULES = _build_schema(
    rule_id=_LONG,
    kind=_STRING,
    level_id=_STRING,
    service_level=_STRING,
    baseline_on_time=_DOUBLE,
    baseline_avg_delay=_DOUBLE,
    hazmat_class=_STRING,
    allowed_vehicles=_STRING_ARRAY,
    allowed_routes=_STRING_ARRAY,
    origin_country=_STRING,
    destination_country=_STRING,
    export_license_required=_BOOLEAN,
    import_restrictions=_STRING,
    restricted_commodities=_STRING_ARRAY,
    from_location=_STRING,
    to_location=_STRING,
    status=_STRING,
    origin_region=_STRING,
    destination_region=_STRING,
    week_of_year=_INT,
    capacity=_DOUBLE,
    forecasted_shipments=_DOUBLE,
)

# Initial schema of the dashboard store. Later loads may add columns.
DASHBOARD_METRICS = _build_schema(
    timestamp=_TIMESTAMP,
    service_level=_STRING,
    on_time_percentage=_DOUBLE,
    baseline_on_time=_DOUBLE,
    avg_delay=_DOUBLE,
    baseline_avg_delay=_DOUBLE,
    delayed_count=_INT,
    total_shipments=_INT,
)

ALERTS = _build_schema(
    message_id=_LONG,
    service_level=_STRING,
    current_status_time=_TIMESTAMP,
    on_time_percentage=_DOUBLE,
    baseline_on_time=_DOUBLE,
    avg_delay=_DOUBLE,
    baseline_avg_delay=_DOUBLE,
    alert_message=_STRING,
)

ALERT_CHANGES = StructType(
    [
        *_build_schema(as_of=_TIMESTAMP, message_id=_LONG, change_type=_STRING),
        *ALERTS.fields[1:],
    ]
)

SHIPMENT_STATUSES = _build_schema(
    shipment_id=_STRING,
    event_id=_LONG,
    event_timestamp=_TIMESTAMP,
    status=_STRING,
    location_id=_STRING,
    estimated_hours_remaining=_DOUBLE,
)

SCAN_ANOMALIES = _build_schema(
    event_id=_LONG,
    shipment_id=_STRING,
    event_timestamp=_TIMESTAMP,
    time_since_last_event=_DOUBLE,
    is_delay=_BOOLEAN,
    is_status_regression=_BOOLEAN,
)

TABLE_SCHEMAS = {
    "shipments": SHIPMENTS,
    "tracking_events": TRACKING_EVENTS,
    "status_messages": STATUS_MESSAGES,
    "trips": TRIPS,
    "incidents": INCIDENTS,
    "feedback": FEEDBACK,
    "customer_contracts": CUSTOMER_CONTRACTS,
    "work_shifts": WORK_SHIFTS,
    "inventory_usage": INVENTORY_USAGE,
    "city_weather": CITY_WEATHER,
    "facilities": FACILITIES,
    "operating_rules": OPERATING_RULES,
}
