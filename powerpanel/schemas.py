"""Explicit schemas of the raw inputs, staging tables and the star schema."""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

MEASURE = DecimalType(18, 3)
MEASURES = ["energy_met_mu", "energy_shortage_mu", "peak_demand_mw", "peak_met_mw"]
TEMPERATURES = ["tmax_c", "tmin_c", "tmean_c"]


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


HISTORY_ROWS = _struct(
    ("source_file", StringType()), ("line_no", LongType()), ("date_str", StringType()), ("state", StringType()),
    ("max_demand_met", StringType()), ("shortage_during_peak", StringType()), ("energy_met", StringType()),
    ("drawl_schedule", StringType()), ("od_ud", StringType()), ("max_od", StringType()),
    ("energy_shortage", StringType()))

# Headings of the history CSV export, in file order; its cells are those of HISTORY_ROWS from date_str on.
HISTORY_CSV_COLUMNS = ["Date", "State", "Max Demand Met", "Shortage During Peak", "Energy Met", "Drawl Schedule",
                       "OD(+) / UD(-)", "Max OD", "Energy Shortage"]

LANDED_FILES = _struct(("path", StringType()), ("modificationTime", TimestampType()), ("length", LongType()),
                       ("content", BinaryType()))

STATE_STAGING = _struct(("report_date", DateType()), ("state", StringType()), *[(m, MEASURE) for m in MEASURES])
REGION_STAGING = _struct(("report_date", DateType()), ("system", StringType()), ("region", StringType()),
                         *[(m, MEASURE) for m in MEASURES])

HISTORY_EXCLUDED = _struct(("source_file", StringType()), ("line_no", LongType()), ("report_date", DateType()),
                           ("state", StringType()), ("energy_met_mu", MEASURE))

DIM_STATE = _struct(("state_id", LongType()), ("state_name", StringType()), ("region_code", StringType()),
                    ("is_ut", BooleanType()))
DIM_DATE = _struct(("date_id", DateType()), ("year", IntegerType()), ("month", IntegerType()), ("day", IntegerType()),
                   ("day_of_week", IntegerType()), ("is_weekend", BooleanType()), ("fin_year", StringType()),
                   ("season", StringType()))
FACT_STATE_DAILY = _struct(("report_date", DateType()), ("state_id", LongType()), *[(m, MEASURE) for m in MEASURES],
                           ("loaded_at", TimestampType()))
FACT_WEATHER_DAILY = _struct(("report_date", DateType()), ("state_id", LongType()),
                             *[(t, MEASURE) for t in TEMPERATURES], ("loaded_at", TimestampType()))

WEATHER_JSON = StructType([StructField("daily", StructType([
    StructField("time", ArrayType(StringType())),
    StructField("temperature_2m_max", ArrayType(MEASURE)),
    StructField("temperature_2m_min", ArrayType(MEASURE)),
    StructField("temperature_2m_mean", ArrayType(MEASURE)),
]))])

RUN_LOG = _struct(("feed", StringType()), ("run_id", LongType()), ("run_date", DateType()),
                  ("source_status", StringType()), ("rows_loaded", LongType()))

SERIES = _struct(("series_key", StringType()), ("day", DateType()), ("value", DoubleType()))
