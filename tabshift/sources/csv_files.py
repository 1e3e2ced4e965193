"""Headed CSV files in and out with Spark's CSV data source.

Quoted fields may hold commas and doubled quotes; an empty field is null.
For raw batches that must be validated line by line (bad quoting, wrong
field counts, non-numeric values), use ``sources.csv_lines`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabshift.sources.sinks import write_versioned

_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "false",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
             sep: str = ",") -> DataFrame:
    """Read headed CSV; with no schema, types are inferred (one extra pass)."""
    reader = spark.read.options(**_OPTIONS).option("sep", sep)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_sink(df: DataFrame, base: str, sep: str = ",") -> str:
    """Write ``df`` as headed CSV part files in a new run folder under ``base``."""
    return write_versioned(df, base, fmt="csv", **{**_OPTIONS, "sep": sep})
