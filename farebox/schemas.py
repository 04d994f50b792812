"""Schemas of the trip tables: raw load, zone dimension, staging and marts.

Raw columns are wide and permissive (every measure is a double, every id a
long); staging narrows them. Column order matters: loaders conform landed
files to ``RAW_SCHEMA`` by name and emit columns in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 trip columns a monthly file carries, in raw-table order.
TRIP_FIELDS: list[T.StructField] = [
    T.StructField("vendorid", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("ratecodeid", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pulocationid", T.LongType()),
    T.StructField("dolocationid", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
    T.StructField("cbd_congestion_fee", T.DoubleType()),
]

TRIP_SCHEMA = T.StructType(TRIP_FIELDS)
TRIP_COLUMNS: list[str] = [f.name for f in TRIP_FIELDS]

# Lineage columns stamped on load.
LOADED_AT = "_loaded_at"
SOURCE_FILE = "_source_file"

RAW_SCHEMA = T.StructType(
    TRIP_FIELDS
    + [
        T.StructField(LOADED_AT, T.TimestampNTZType()),
        T.StructField(SOURCE_FILE, T.StringType()),
    ]
)
RAW_COLUMNS: list[str] = [f.name for f in RAW_SCHEMA.fields]

# The six raw columns that identify one trip across repeats and reloads.
TRIP_KEY: list[str] = [
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "fare_amount",
]

# The same key after staging renames it.
STAGED_KEY: list[str] = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
]

RAW_TO_STAGED = dict(zip(TRIP_KEY, STAGED_KEY))

# Numeric raw columns that data profiling covers.
MONEY_COLUMNS: list[str] = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]
NUMERIC_RAW_COLUMNS: list[str] = [
    "vendorid",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "payment_type",
] + MONEY_COLUMNS

ZONE_SCHEMA = T.StructType(
    [
        T.StructField("locationid", T.LongType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Staging output, 46 columns in published order.
STAGING_COLUMNS: list[str] = [
    "trip_id",
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "rate_code_id",
    "payment_type_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_date",
    "pickup_hour",
    "pickup_day_of_week",
    "is_weekend",
    "is_rush_hour",
    "time_of_day",
    "passenger_count",
    "trip_distance_km",
    "trip_duration_minutes",
    "speed_kmh",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "total_amount",
    "fare_per_km",
    "tip_percentage",
    "store_and_fwd_flag",
    "pickup_borough",
    "pickup_zone",
    "pickup_service_zone",
    "dropoff_borough",
    "dropoff_zone",
    "dropoff_service_zone",
    "is_airport_trip",
    LOADED_AT,
    SOURCE_FILE,
    "distance_category",
    "duration_category",
    "fare_category",
    "tip_category",
    "party_size",
    "speed_category",
]

# Charges that staging turns from NULL into 0 (tip_amount is deliberately absent).
ZERO_FILLED_CHARGES: list[str] = [
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]

CATEGORY_COLUMNS: list[str] = [
    "distance_category",
    "duration_category",
    "fare_category",
    "tip_category",
    "party_size",
    "speed_category",
]
