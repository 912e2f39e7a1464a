"""Column names and types shared by every module."""

from pyspark.sql import types as T

# The eight ledger dimensions, in the order extracts deliver them.
DIMENSIONS = [
    "profile",
    "line_item",
    "budget_unit",
    "token",
    "body",
    "site",
    "lineup",
    "institutions",
]

# A posting is identified by its dimensions and its month.
POSTING_KEY = DIMENSIONS + ["period"]

# Hierarchy levels, top to bottom.
LEVELS = ["profile", "site", "lineup"]

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

RAW_ACTUALS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + [T.StructField(d, T.StringType()) for d in DIMENSIONS]
    + [
        T.StructField("date_text", T.StringType()),
        T.StructField("actual_text", T.StringType()),
    ]
)

RAW_PLANS_SCHEMA = T.StructType(
    [f for f in RAW_ACTUALS_SCHEMA.fields if f.name != "actual_text"]
    + [T.StructField("plan_text", T.StringType())]
)

# The 26 model inputs, in the order the forest sees them.
FEATURES = [
    "time_index",
    "month",
    "year",
    "quarter",
    "day_of_year",
    "lag_1",
    "lag_2",
    "lag_3",
    "lag_6",
    "lag_12",
    "rolling_mean_3",
    "rolling_mean_6",
    "rolling_std_3",
    "rolling_std_6",
    "sin_month",
    "cos_month",
    "sin_quarter",
    "cos_quarter",
    "trend",
    "trend_squared",
    "month_trend",
    "quarter_trend",
    "diff_1",
    "diff_2",
    "pct_change_1",
    "pct_change_3",
]
