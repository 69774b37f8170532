"""Declared table layouts: column order, types, keys and NOT NULL columns."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType,
                               StructField, StructType)

_TYPES = {"date": DateType(), "bigint": LongType(), "double": DoubleType(),
          "string": StringType(), "boolean": BooleanType()}


def _struct(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


LISTING_SNAPS = _struct(
    "date date, property_id bigint, listing_id bigint, parcel_number string,"
    " county_fips_code string, street_address string, city string, state string, zip string,"
    " price bigint, type string, beds bigint, baths double, floor_size bigint, lot_size bigint,"
    " built_in bigint, geo_lat double, geo_long double, load_date date")

PENDING_SNAPS = _struct(
    "date date, property_id bigint, pending_id bigint, parcel_number string,"
    " county_fips_code string, street_address string, city string, state string, zip string,"
    " price bigint, type string, beds bigint, baths double, floor_size bigint, lot_size bigint,"
    " built_in bigint, geo_lat double, geo_long double, days_on_market bigint,"
    " agent_name string, agent_email string, agent_phone string, agent_office string,"
    " days_in_contract bigint, load_date date")

SOLD_RECORDS = _struct(
    "date date, property_id bigint, county_fips_code string, parcel_number string,"
    " street_address string, city string, state string, zip string, county string, type string,"
    " beds bigint, baths double, floor_size bigint, lot_size bigint, built_in bigint,"
    " geo_lat double, geo_long double, estimated_value double, sold_date string,"
    " sold_price bigint, list_price_initial bigint, list_price_final bigint, listed_on string,"
    " pending_on string, agent_name string, agent_email string, agent_phone string,"
    " agent_office string, load_date date")

ZIP_METROS = _struct("metro string, zipcode string, display_name string")

FEED_LINES = _struct("feed_file string, line_no bigint, line string")

SCHEMAS = {
    "listing_snaps": LISTING_SNAPS,
    "pending_snaps": PENDING_SNAPS,
    "sold_records": SOLD_RECORDS,
    "zip_metros": ZIP_METROS,
}

FACT_TABLES = ("listing_snaps", "pending_snaps", "sold_records")

# Snapshot key of each fact table; sale records have none and only append.
KEYS = {"listing_snaps": ("date", "listing_id"), "pending_snaps": ("date", "pending_id"),
        "sold_records": ()}

# Columns the stored tables declare NOT NULL.
DECLARED_NOT_NULL = {
    "listing_snaps": ("date", "listing_id"),
    "pending_snaps": ("date", "pending_id"),
    "sold_records": ("date",),
    "zip_metros": ("metro", "zipcode"),
}

# Weekly sale files name the list prices differently from the stored table.
SOLD_FEED_ALIASES = {"listed_price": "list_price_initial", "pending_price": "list_price_final"}

# Feed file name prefix of each fact table.
FEED_KINDS = {"listings": "listing_snaps", "pendings": "pending_snaps", "solds": "sold_records"}

SINGLE_FAMILY = "single_family"


def columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields]
