"""Text cleaning: hand-made edge cases and whole-table checks against plain Python."""

import re
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F
from tabshift.functions.text import (ascii_fold, last_segment, replace_aliases, strip_patterns,
                                     trailing_digits)

PHRASES = ["and chauffeur,", "and cook,", "and maid,", "and valet,", "and secretary,",
           "and governess,", "and dragoman,", "and clerk,", "and nurse,", "and manservant,"]
SPACE = " \t\n\r\x0b\x0c"


def py_strip(v):
    for p in PHRASES:
        v = re.sub(re.escape(p), "", v, flags=re.I)
    for pat in (r",\[[0-9]+\]", r"\[[0-9]+\]", r"\[Note [0-9]+\]"):
        v = re.sub(pat, "", v, flags=re.I)
    return v


def py_fold(v):
    return unicodedata.normalize("NFKD", v).encode("ascii", "ignore").decode().strip(SPACE)


def py_segment(v):
    return v.split(",")[-1].strip(SPACE)


def py_alias(v):
    for old, new in [("New York City", "US"), ("UK", "England"), ("London", "England"),
                     ("Smaland", "Sweden"), ("Cork", "Ireland")]:
        v = v.replace(old, new)
    return v


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_role_phrases_edge_cases(spark):
    got = one_col(spark, ["And Maid, Roe, Miss Ann,[12]", "x [Note 3] y", "AND VALET,z[7]", None],
                  strip_patterns)
    assert got == [" Roe, Miss Ann", "x  y", "z", None]


def test_ascii_fold_edge_cases(spark):
    got = one_col(spark, ["Småland", "Søholt", "Straße", "ﬁn", "北京", None, "  René \t"], ascii_fold)
    assert got == ["Smaland", "Sholt", "Strae", "fin", "", None, "Rene"]


def test_last_segment_and_aliases(spark):
    assert one_col(spark, ["a", "a, b, c, d", "a,", " x ,  y  "], last_segment) == ["a", "d", "", "y"]
    got = one_col(spark, ["London", "County Cork", "uk", "Småland", "New York City, UK"], replace_aliases)
    assert got == ["England", "County Ireland", "uk", "Småland", "US, England"]


def test_trailing_digits(spark):
    got = one_col(spark, ["A/5 21171", "STON/O2. 3101282", "LINE", "4417 ", "4417\n", "007", None],
                  trailing_digits)
    assert got == ["21171", "3101282", "", "", "", "007", None]


def _raw(root):
    con = duckdb.connect()
    return con.execute(f"SELECT name, hometown FROM read_parquet('{root}/hometowns.parquet')").fetchall()
