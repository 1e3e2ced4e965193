"""Parse roster CSV batches held as one row per physical line.

Rules: line 1 of each file is its header, which fixes the field list (and
whether ``Survived`` is present).  A trailing ``\\r`` is removed from every
line; lines that are then empty, or equal to the header, are skipped.  Every
other line is a data line.  Fields are separated by commas; a field that
starts with a double quote runs to its closing quote, ``""`` inside standing
for one quote, and only a comma or the line end may follow it.  A data line
is valid when it has the header's field count and its numeric fields parse;
empty fields are null and other text is kept exactly.

Splitting a line into fields is the one step done in Python (one pattern per
field, vectorised over Arrow batches, for fields of any length); header
matching, type checks, casts and the per-file report are Spark expressions.
The header of each file is joined to its lines by file name, so files are
processed in parallel and a large file is spread over many tasks.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header names of the raw roster files and the roster columns they fill.
FIELD_COLUMNS = {
    "PassengerId": "passenger_id", "Survived": "survived", "Pclass": "pclass", "Name": "name",
    "Sex": "sex", "Age": "age", "SibSp": "sibsp", "Parch": "parch", "Ticket": "ticket",
    "Fare": "fare", "Cabin": "cabin", "Embarked": "embarked",
}
INTEGER_FIELDS = ["PassengerId", "Pclass", "SibSp", "Parch"]
DECIMAL_FIELDS = ["Age", "Fare"]
OUTPUT_COLUMNS = ["file_name", "line_no", "passenger_id", "survived", "pclass", "name", "sex", "age",
                  "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]
_TYPES = {"passenger_id": "bigint", "survived": "int", "pclass": "int", "age": "double",
          "sibsp": "int", "parch": "int", "fare": "double"}

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# A quoted or a bare field, and the comma or line end behind it.
_FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|([^",][^,]*|))(,|\Z)')


def _split(line: str):
    if not line:
        return None if line is None else []
    fields, at, more = [], 0, True
    while more:
        found = _FIELD.match(line, at)
        if found is None:
            return None
        quoted, bare, more = found.groups()
        fields.append(bare if quoted is None else quoted.replace('""', '"'))
        at = found.end()
    return fields


@F.pandas_udf(T.ArrayType(T.StringType()))
def split_fields(lines: pd.Series) -> pd.Series:
    """Fields of each line, or null when its quoting is broken."""
    return lines.map(_split)


def _strip_cr(col: Column) -> Column:
    return F.regexp_replace(col, r"\r\z", "")


def headers_of(lines: DataFrame) -> DataFrame:
    """Line 1 of each file, as ``file_name`` and ``header``."""
    return lines.filter(F.col("line_no") == 1).select("file_name", _strip_cr(F.col("line")).alias("header"))


def classify_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Label every line: header, skipped, valid, field_count or bad_number.

    ``headers`` (file_name, header) defaults to line 1 of each file in
    ``lines``; lines of files without a header are left out.  Valid lines
    carry their fields as a name-to-text map in ``fields``.
    """
    prepared = lines.select("file_name", "line_no", "line")
    if headers is None:
        headers = headers_of(prepared)
    return classify_with_header(prepared.join(headers, "file_name"))


def classify_with_header(lines: DataFrame) -> DataFrame:
    """Like :func:`classify_lines` for lines that already carry their file's ``header``."""
    prepared = lines.select("file_name", "line_no", "line", "header",
                            F.col("line").endswith("\r").alias("crlf"),
                            _strip_cr(F.col("line")).alias("text"))
    joined = prepared.withColumn("names", split_fields(F.col("header")))
    is_header = F.col("line_no") == 1
    skipped = (F.col("text") == "") | (F.col("text") == F.col("header"))
    fields = F.when(~is_header & ~skipped, split_fields(F.col("text")))
    staged = joined.withColumn("__fields", fields)
    field_ok = F.col("__fields").isNotNull() & (F.size("__fields") == F.size("names"))
    as_map = F.map_from_arrays(F.col("names"), F.col("__fields"))
    staged = staged.withColumn("fields", F.when(field_ok, as_map))

    def value(name: str) -> Column:
        return F.col("fields").getItem(name)

    def is_empty(name: str) -> Column:
        return value(name).isNull() | (value(name) == "")

    numbers_ok = F.lit(True)
    for name in INTEGER_FIELDS:
        fits = value(name).try_cast(_TYPES[FIELD_COLUMNS[name]]).isNotNull()
        numbers_ok = numbers_ok & F.coalesce(value(name).rlike(_INTEGER) & fits, F.lit(False))
    for name in DECIMAL_FIELDS:
        numbers_ok = numbers_ok & (is_empty(name) | F.coalesce(value(name).rlike(_DECIMAL), F.lit(False)))
    has_label = F.array_contains(F.col("names"), "Survived")
    label_ok = ~has_label | F.coalesce(value("Survived").isin("0", "1"), F.lit(False))
    status = (F.when(is_header, "header").when(skipped, "skipped")
              .when(~field_ok, "field_count").when(~(numbers_ok & label_ok), "bad_number")
              .otherwise("valid"))
    return staged.select("file_name", "line_no", "line", "crlf", has_label.alias("has_label"),
                         status.alias("status"), "fields")


def typed_rows(classified: DataFrame) -> DataFrame:
    """Typed roster rows of the valid lines; empty fields are null."""
    valid = classified.filter(F.col("status") == "valid")
    cols = [F.col("file_name"), F.col("line_no")]
    for field, column in FIELD_COLUMNS.items():
        raw = F.col("fields").getItem(field)
        text = F.when(raw != "", raw)
        if column in _TYPES:
            text = text.cast(_TYPES[column])
        else:
            text = text.cast("string")
        cols.append(text.alias(column))
    return valid.select(*cols).select(*OUTPUT_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Invalid data lines with their reason."""
    return classified.filter(F.col("status").isin("field_count", "bad_number")).select(
        "file_name", "line_no", "line", F.col("status").alias("reason"))


def batch_report(classified: DataFrame) -> DataFrame:
    """Per file: label flag, data lines, valid, rejected by reason, skipped and CRLF lines."""
    s = F.col("status")
    return classified.groupBy("file_name").agg(
        F.first("has_label").alias("has_label"),
        F.count_if(s.isin("valid", "field_count", "bad_number")).alias("data_lines"),
        F.count_if(s == "valid").alias("valid"),
        F.count_if(s == "field_count").alias("field_count"),
        F.count_if(s == "bad_number").alias("bad_number"),
        F.count_if(s == "skipped").alias("skipped"),
        F.count_if(F.col("crlf")).alias("crlf"))
