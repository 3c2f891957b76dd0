"""Table shapes and the fixed values of the weather data model."""

from pyspark.sql import types as T

# Marker for a missing measure in station files and in some legacy rows.
MISSING = -9999

# Measures are stored in tenths: 0.1 degC for temperatures, 0.1 mm for
# precipitation.  Statistics report degC and cm.
TEMPERATURE_DIVISOR = 10.0
PRECIPITATION_DIVISOR = 100.0

MEASURES = ["max_temp", "min_temp", "precipitation"]
RECORD_KEY = ["station_id", "date"]
RECORD_COLUMNS = ["station_id", "date", *MEASURES]
STATISTICS_KEY = ["station_id", "year"]
STATISTICS_MEASURES = ["avg_max_temp", "avg_min_temp", "total_precipitation"]
STATISTICS_COLUMNS = ["station_id", "year", *STATISTICS_MEASURES]

# One landing file is identified by its batch and its path inside the batch.
FILE_KEY = ["batch_id", "path"]

# Outcome of judging one station file.
LOADED = "loaded"
DUPLICATE_KEY = "duplicate_key"
PARSE_ERROR = "parse_error"

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("max_temp", T.IntegerType(), True),
        T.StructField("min_temp", T.IntegerType(), True),
        T.StructField("precipitation", T.IntegerType(), True),
    ]
)

STATISTICS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType(), False),
        T.StructField("year", T.IntegerType(), False),
        T.StructField("avg_max_temp", T.DoubleType(), True),
        T.StructField("avg_min_temp", T.DoubleType(), True),
        T.StructField("total_precipitation", T.DoubleType(), True),
    ]
)

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("station_id", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("n_records", T.LongType(), False),
    ]
)

# Landing times are wall-clock UTC without a zone (TIMESTAMP_NTZ).
LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

LANDING_LINES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

LANDING_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("landing_dir", T.StringType()),
        T.StructField("opened_at", T.TimestampNTZType()),
    ]
)
