"""Readers for the roster tables.

Every reader takes the folder that holds the tables as an argument; nothing
here knows where data lives.  Each table is one Parquet dataset named after
the table, so Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of a roster record, in the order the rosters store them.
ROSTER_COLUMNS = [
    "passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch",
    "ticket", "fare", "cabin", "embarked", "recorded_at",
]
# Numeric passenger attributes usable as model features (ids never are).
NUMERIC_FEATURES = ["pclass", "age", "sibsp", "parch", "fare"]
# Model features of the survival model, with the sex indicator.
SURVIVAL_FEATURES = ["pclass", "sex_int", "age", "sibsp", "parch", "fare"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in double columns: missing is NULL everywhere."""
    doubles = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    if not doubles:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in doubles})


def roster_labelled(spark: SparkSession, root: str) -> DataFrame:
    """Records of passengers whose outcome is known."""
    return nan_to_null(read_table(spark, root, "roster_labelled"))


def roster_unlabelled(spark: SparkSession, root: str) -> DataFrame:
    """Records of passengers to be scored; no ``survived`` column."""
    return nan_to_null(read_table(spark, root, "roster_unlabelled"))


def hometowns(spark: SparkSession, root: str) -> DataFrame:
    """The scraped name-to-hometown list."""
    return read_table(spark, root, "hometowns")


def roster_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw roster CSV batches, one row per physical line."""
    return read_table(spark, root, "roster_csv_lines")
