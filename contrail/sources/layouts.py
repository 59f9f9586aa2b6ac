"""Column layouts of the raw airline files.

Raw files bind columns by position, so these lists are the single statement of
each layout. Every raw field is read as text and typed later.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# The 41 fields of a T-100 Market line, in the order of the published layout.
MARKET_FIELDS = [
    "passengers", "freight", "mail", "distance",
    "unique_carrier", "airline_id", "unique_carrier_name", "unique_carrier_entity", "region",
    "carrier", "carrier_name", "carrier_group", "carrier_group_new",
    "origin_airport_id", "origin_airport_seq_id", "origin_city_market_id", "origin", "origin_city_name",
    "origin_state_abr", "origin_state_fips", "origin_state_nm", "origin_country", "origin_country_name",
    "origin_wac",
    "dest_airport_id", "dest_airport_seq_id", "dest_city_market_id", "dest", "dest_city_name",
    "dest_state_abr", "dest_state_fips", "dest_state_nm", "dest_country", "dest_country_name",
    "dest_wac",
    "year", "quarter", "month", "distance_group", "class", "data_source",
]

# The ten fields of an on-time flight file, in file order.
FLIGHT_FIELDS = [
    "airline_id", "fl_date", "unique_carrier", "origin", "state", "dest", "flight_num",
    "dep_delay", "arr_delay", "cancelled",
]

# The four fields of a Schedule P-1.1 or P-1.2 income file.
INCOME_FIELDS = ["net_income", "unique_carrier_name", "year", "quarter"]

# Text value of the passengers field on a header line of a market file.
MARKET_HEADER_PASSENGERS = "PASSENGERS"
# Text value of the net income field on a header line of an income file.
INCOME_HEADER_NET_INCOME = "NET_INCOME"


def text_schema(fields: list[str], extra: int = 0) -> StructType:
    """An all-text schema; `extra` unnamed fields absorb a trailing comma."""
    cols = [StructField(name, StringType(), True) for name in fields]
    cols += [StructField(f"_extra_{i}", StringType(), True) for i in range(extra)]
    return StructType(cols)


def text_ddl(fields: list[str]) -> str:
    """DDL string of an all-text schema, for `from_csv`."""
    return ", ".join(f"`{name}` STRING" for name in fields)


# Schemas of the extract tables, for readers that cannot infer them (streams).
FLIGHT_RECORD_DDL = (
    "airline_id BIGINT, fl_date DATE, unique_carrier STRING, origin STRING, state STRING, "
    "dest STRING, flight_num INT, dep_delay STRING, arr_delay STRING, cancelled STRING, "
    "source_file STRING, loaded_at TIMESTAMP_NTZ")
MARKET_RECORD_DDL = text_ddl(MARKET_FIELDS + ["source_file"]) + ", `loaded_at` TIMESTAMP_NTZ"
INCOME_RECORD_DDL = text_ddl(INCOME_FIELDS + ["source_file"])
MARKET_LINES_DDL = "line_id BIGINT, source_file STRING, line STRING"
