"""Raw CSV ingest: an independent line parser, per-file counts, export round trip."""

import re

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tabshift.plans import csv_jobs, passengers

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse(text):
    """Split by the stated rules with a hand-written scanner; None on bad quoting."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            fields.append("".join(buf))
            if i == n:
                return fields
            if text[i] != ",":
                return None
            i += 1
        else:
            j = text.find(",", i)
            if j < 0:
                fields.append(text[i:])
                return fields
            fields.append(text[i:j])
            i = j + 1


def expected_from_lines(root):
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_name, line_no, line FROM read_parquet('{root}/roster_csv_lines.parquet')").fetchall()
    files = {}
    for f, no, line in rows:
        files.setdefault(f, {})[no] = line
    typed, report = {}, {}
    for f, lines in files.items():
        if 1 not in lines:
            continue
        header = lines[1].removesuffix("\r")
        names = parse(header)
        rep = dict(has_label="Survived" in names, data_lines=0, valid=0, field_count=0, bad_number=0,
                   skipped=0, crlf=sum(l.endswith("\r") for l in lines.values()))
        for no, line in lines.items():
            if no == 1:
                continue
            text = line.removesuffix("\r")
            if text == "" or text == header:
                rep["skipped"] += 1
                continue
            rep["data_lines"] += 1
            vals = parse(text)
            if vals is None or len(vals) != len(names):
                rep["field_count"] += 1
                continue
            rec = dict(zip(names, vals))
            ok = all(INT.match(rec[k]) for k in ("PassengerId", "Pclass", "SibSp", "Parch"))
            ok = ok and all(rec[k] == "" or DEC.match(rec[k]) for k in ("Age", "Fare"))
            ok = ok and ("Survived" not in rec or rec["Survived"] in ("0", "1"))
            if not ok:
                rep["bad_number"] += 1
                continue
            rep["valid"] += 1
            typed[(f, no)] = (int(rec["PassengerId"]), int(rec["Survived"]) if "Survived" in rec else None,
                              int(rec["Pclass"]), rec["Name"] or None, rec["Sex"] or None,
                              float(rec["Age"]) if rec["Age"] else None, int(rec["SibSp"]), int(rec["Parch"]),
                              rec["Ticket"] or None, float(rec["Fare"]) if rec["Fare"] else None,
                              rec["Cabin"] or None, rec["Embarked"] or None)
        report[f] = rep
    return typed, report


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_and_report_match_line_parser(spark, scale):
    root = data_root(scale)
    want_rows, want_report = expected_from_lines(root)
    got = {(r[0], r[1]): tuple(r[2:]) for r in csv_jobs.roster_csv_ingest(spark, root).collect()}
    assert got == want_rows
    rep = {r.file_name: dict(has_label=r.has_label, data_lines=r.data_lines, valid=r.valid,
                             field_count=r.field_count, bad_number=r.bad_number, skipped=r.skipped,
                             crlf=r.crlf)
           for r in csv_jobs.csv_batch_report(spark, root).collect()}
    assert rep == want_report


def test_edge_lines(spark):
    # Made-up lines for the test: a quoted comma, a doubled quote, an empty field,
    # an unterminated quote, text after a closing quote, a bad number, CRLF, a blank line.
    header = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    lines = [header + "\r",
             '1,3,"Roe, Miss. Ann ""Nan""",female,,0,0,A/5 1,7.25,,S\r',
             '2,3,"Roe, Mr. Bo,male,30,0,0,1,7,,S',
             '3,3,"Roe" x,male,30,0,0,1,7,,S',
             '4,3,Bo,male,abt 30,0,0,1,7,,S',
             "", header]
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)],
                               "file_name string, line_no long, line string")
    from tabshift.sources.csv_lines import batch_report, classify_lines, typed_rows
    classified = classify_lines(df)
    status = {r.line_no: r.status for r in classified.collect()}
    assert status == {1: "header", 2: "valid", 3: "field_count", 4: "field_count", 5: "bad_number",
                      6: "skipped", 7: "skipped"}
    row = typed_rows(classified).first()
    assert row.name == 'Roe, Miss. Ann "Nan"' and row.age is None and row.cabin is None
    assert row.survived is None and row.fare == 7.25
    rep = batch_report(classified).first()
    assert (rep.data_lines, rep.valid, rep.field_count, rep.bad_number, rep.skipped, rep.crlf) == (4, 1, 2, 1, 2, 2)


def test_export_round_trip(spark, scratch_dir):
    root = data_root("odd")
    lines = csv_jobs.roster_csv_export(spark, root)
    assert lines.filter(F.col("line_no") == 1).first().line == csv_jobs.LABELLED_HEADER
    from tabshift.sources.csv_lines import classify_lines, typed_rows
    back = typed_rows(classify_lines(lines.withColumn("file_name", F.lit("export.csv"))))
    cols = csv_jobs.EXPORT_COLUMNS
    want = passengers.labelled_passengers(spark, root).select(*cols)
    assert back.count() == want.count() == lines.count() - 1
    assert back.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(back.select(*cols)).count() == 0
    path = csv_jobs.write_roster_csv(spark, data_root("sf0.001"), f"{scratch_dir}/export")
    import glob
    text = "".join(open(p).read() for p in sorted(glob.glob(f"{path}/part-*"))).splitlines()
    assert text[0] == csv_jobs.LABELLED_HEADER and text.count(csv_jobs.LABELLED_HEADER) == 1


def test_ingest_loads_each_file_once(spark, scratch_dir):
    root = data_root("sf0.001")
    lines = spark.read.parquet(f"{root}/roster_csv_lines.parquet")
    base = f"{scratch_dir}/ingest"
    first = csv_jobs.ingest_csv_batches(spark, lines, base)
    assert first is not None
    assert csv_jobs.ingest_csv_batches(spark, lines, base) is None
    rows = csv_jobs.read_ingested(spark, base)
    assert rows.count() == csv_jobs.roster_csv_ingest(spark, root).count()
