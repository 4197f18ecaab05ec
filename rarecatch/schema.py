"""Column names, types and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The fourteen merchant categories the model knows, in alphabetical order.
CATEGORIES = (
    "entertainment",
    "food_dining",
    "gas_transport",
    "grocery_net",
    "grocery_pos",
    "health_fitness",
    "home",
    "kids_pets",
    "misc_net",
    "misc_pos",
    "personal_care",
    "shopping_net",
    "shopping_pos",
    "travel",
)

CATEGORY_COLUMNS = tuple(f"category_{c}" for c in CATEGORIES)

# The seven numeric model inputs, in the order model bundles store their scaler statistics.
NUMERIC_FEATURES = ("amt", "zip", "lat", "long", "city_pop", "merch_lat", "merch_long")

# The order in which standardisation statistics are reported.
SCALER_REPORT_ORDER = ("amt", "lat", "long", "city_pop", "merch_lat", "merch_long", "zip")

# The 22 model inputs, in model order.
FEATURE_NAMES = (
    "amt",
    "gender",
    "zip",
    "lat",
    "long",
    "city_pop",
    "merch_lat",
    "merch_long",
) + CATEGORY_COLUMNS

INTEGER_FEATURES = ("gender",) + CATEGORY_COLUMNS

LABEL = "is_fraud"

# Identifier, personal and time columns removed before modelling.
UNUSED_COLUMNS = (
    "row_index",
    "unix_time",
    "trans_date_trans_time",
    "cc_num",
    "trans_num",
    "street",
    "dob",
    "city",
    "merchant",
    "job",
    "last",
    "first",
    "state",
)

RAW_TXN_SCHEMA = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("trans_date_trans_time", T.TimestampNTZType()),
        T.StructField("cc_num", T.LongType()),
        T.StructField("merchant", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("amt", T.DoubleType()),
        T.StructField("first", T.StringType()),
        T.StructField("last", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zip", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("city_pop", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("trans_num", T.StringType()),
        T.StructField("unix_time", T.LongType()),
        T.StructField("merch_lat", T.DoubleType()),
        T.StructField("merch_long", T.DoubleType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)

RAW_TXN_COLUMNS = tuple(f.name for f in RAW_TXN_SCHEMA.fields)

SERVED_SCHEMA = T.StructType(
    [
        T.StructField("trans_num", T.StringType()),
        T.StructField("model_version", T.LongType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("amt", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("zip", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("long", T.DoubleType()),
        T.StructField("city_pop", T.LongType()),
        T.StructField("merch_lat", T.DoubleType()),
        T.StructField("merch_long", T.DoubleType()),
        T.StructField("category", T.StringType()),
    ]
)

# Defaults a scoring request takes for absent fields (those of the entry form).
REQUEST_DEFAULTS = {
    "amt": 75.0,
    "gender": "M",
    "zip": 12345,
    "lat": 39.95,
    "long": -75.16,
    "city_pop": 50000,
    "merch_lat": 39.96,
    "merch_long": -75.14,
    "category": "entertainment",
}

# Model input schema: doubles for the numerics, longs for the code and flags.
MODEL_INPUT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if name in INTEGER_FEATURES else T.DoubleType())
        for name in FEATURE_NAMES
    ]
)

FRAUD_LABEL = "Fraud"
NOT_FRAUD_LABEL = "Not Fraud"

DEFAULT_SEED = 42
