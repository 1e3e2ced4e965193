"""From raw files to a submission, against plain Python; all lines are made up for the tests."""

from pathlib import Path

import numpy as np
from tabshift.plans.submission import csv_files_submission, score_files

HEAD = "PassengerId,{}Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def as_lines(spark, files: dict[str, list[str]]):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(4)


def text(run: str) -> list[str]:
    return [line for p in sorted(Path(run).glob("submission/run-*/part-*")) for line in p.read_text().splitlines()]


def test_conflicts_copies_and_rejects(spark, scratch_dir):
    known = [f'{i},{i % 2},{1 + i % 3},"A, Mr. B",{"male" if i % 3 else "female"},{20 + i},0,0,T {i},{5 + i},,S' for i in range(1, 21)]
    open_ = [f"{i},2,C,female,,1,0,T,,,Q" for i in (100, 101, 102)]
    files = {
        "a.csv": [HEAD.format("Survived,"), *known, known[0], "30,1,1,D,male,1,0,0,T,1,,S", "31,1,1,E,male,abt 30,0,0,T,1,,S"],
        "b.csv": [HEAD.format("") + "\r", *[line + "\r" for line in open_], "5,2,C,female,,1,0,T,,,Q\r", "1\r,2,C,female,,1,0,T,,,Q"],
        "c.csv": [HEAD.format(""), open_[0], "101,3,C,female,,1,0,T,,,Q"],
        "d.csv": [HEAD.format("Survived,"), "30,0,1,D,male,1,0,0,T,1,,S"]}
    run = f"{scratch_dir}/submission-odd"
    got = score_files(as_lines(spark, files), run)
    assert sorted(r["passenger_id"] for r in got.collect()) == [100, 102]
    assert text(run) == ["PassengerId,Survived", *[f"{r['passenger_id']},{r['survived']}" for r in got.orderBy("passenger_id").collect()]]
    reasons = {(r["passenger_id"], r["reason"]) for r in spark.read.parquet(f"{run}/conflicting_passengers").collect()}
    assert reasons == {(5, "with_and_without_outcome"), (30, "lines_differ"), (101, "lines_differ")}
    rejected = spark.read.parquet(f"{run}/rejected_lines").collect()
    assert sorted((r["file_name"], r["reason"]) for r in rejected) == [("a.csv", "bad_number"), ("b.csv", "bad_number")]
    again = score_files(as_lines(spark, {k[::-1]: [v[0], *v[:0:-1]] for k, v in files.items()}), f"{run}-2")
    assert {r["passenger_id"]: round(r["probability"], 9) for r in again.collect()} == {
        r["passenger_id"]: round(r["probability"], 9) for r in got.collect()}


def test_without_outcomes_nothing_is_known(spark, scratch_dir):
    got = score_files(as_lines(spark, {"x": [HEAD.format(""), "1,2,C,female,,1,0,T,,,Q"]}), f"{scratch_dir}/submission-open")
    assert [tuple(r) for r in got.collect()] == [(1, 0.5, 0)]
