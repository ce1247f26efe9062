"""Declared schemas of the feeds the library reads. Every field is nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def nullable(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The trip feed's 18 columns, in file order.
TRIP_SCHEMA = nullable(
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampType()),
    ("tpep_dropoff_datetime", TimestampType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", IntegerType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
)

# The customer master file.
CUSTOMER_SCHEMA = nullable(
    ("CustomerID", LongType()),
    ("FirstName", StringType()),
    ("LastName", StringType()),
    ("Email", StringType()),
    ("Phone", StringType()),
    ("City", StringType()),
    ("Country", StringType()),
    ("Age", IntegerType()),
)

# Customer master drop files: CUST_MSTR_yyyyMMdd.csv
CUST_MSTR_SCHEMA = nullable(("CustomerID", LongType()), ("Name", StringType()), ("City", StringType()))

# Master/child export drop files: master_child_export-yyyyMMdd.csv
MASTER_CHILD_SCHEMA = nullable(("MasterID", LongType()), ("ChildName", StringType()), ("Value", DoubleType()))

# The order table that the order export is loaded into.
ECOM_ORDER_SCHEMA = nullable(
    ("OrderID", StringType()), ("Product", StringType()), ("Quantity", LongType()), ("Price", DoubleType())
)

# Load cursor: one row per source table.
CURSOR_SCHEMA = nullable(("TableName", StringType()), ("LastProcessedTime", TimestampType()))
