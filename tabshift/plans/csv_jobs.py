"""Raw roster CSV jobs: typed ingest with quarantine, per-file report, and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabshift.operators.ordering import with_ordinal
from tabshift.plans.passengers import labelled_passengers
from tabshift.sources.csv_lines import batch_report, classify_lines, quarantined_lines, typed_rows
from tabshift.sources.sinks import new_run_folder, write_lines
from tabshift.sources.tables import roster_csv_lines

# Header of a labelled roster file, in field order.
LABELLED_HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
EXPORT_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch",
                  "ticket", "fare", "cabin", "embarked"]


def roster_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed roster rows of every valid data line, keyed by (file_name, line_no)."""
    return typed_rows(classify_lines(roster_csv_lines(spark, root)))


def csv_batch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw CSV file: data lines, valid rows, rejects by reason, skipped and CRLF lines."""
    return batch_report(classify_lines(roster_csv_lines(spark, root)))


def _completed_runs(spark: SparkSession, base: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    runs = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{name}/files/_SUCCESS")
        if status.isDirectory() and name.startswith("run-") and fs.exists(done):
            runs.append(f"{base.rstrip('/')}/{name}")
    return sorted(runs)


def ingest_csv_batches(spark: SparkSession, lines: DataFrame, out_base: str) -> str | None:
    """Load the files of ``lines`` not loaded before, as one new run under ``out_base``.

    A run writes ``rows`` (typed rows), ``quarantine`` (rejected lines with a
    reason) and last ``files`` (the file names it loaded).  Only runs whose
    ``files`` list completed count, so a run stopped half way is ignored and
    its files are loaded again by the next run: no file is loaded twice.
    Returns the new run folder, or None when every file was loaded already.
    """
    runs = _completed_runs(spark, out_base)
    pending = lines
    if runs:
        loaded = spark.read.parquet(*[f"{r}/files" for r in runs])
        pending = lines.join(loaded, "file_name", "left_anti")
    files = pending.select("file_name").distinct()
    if files.isEmpty():
        return None
    run = new_run_folder(out_base)
    classified = classify_lines(pending)
    typed_rows(classified).write.mode("errorifexists").parquet(f"{run}/rows")
    quarantined_lines(classified).write.mode("errorifexists").parquet(f"{run}/quarantine")
    files.write.mode("errorifexists").parquet(f"{run}/files")
    return run


def read_ingested(spark: SparkSession, out_base: str, part: str = "rows") -> DataFrame:
    """Union of ``rows`` (or ``quarantine``) over all completed ingest runs."""
    runs = _completed_runs(spark, out_base)
    if not runs:
        raise FileNotFoundError(f"no completed ingest run under {out_base}")
    return spark.read.parquet(*[f"{r}/{part}" for r in runs])


def csv_field(col: str, kind: str) -> F.Column:
    """Render one value in the raw file format.

    Null is empty; text holding a comma, quote, CR or LF is quoted with inner
    quotes doubled; whole doubles print without a fraction part.
    """
    c = F.col(col)
    if kind == "double":
        text = c.cast("string")  # shortest digits, with an exponent below 1e-3 and from 1e7 on
        text = (F.when((c == F.rint(c)) & (F.abs(c) < 1e37), text.try_cast("decimal(38,0)").cast("string"))
                .when(F.abs(c) >= 1e7, F.rtrim(text.try_cast("decimal(38,10)").cast("string"), F.lit("0")))
                .otherwise(F.replace(text, F.lit(".0E"), F.lit("E"))))
    elif kind == "string":
        needs = c.rlike('[,"\r\n]')
        text = F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
                      ).otherwise(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def roster_lines(roster: DataFrame) -> DataFrame:
    """Header plus one CSV line per row in passenger_id order, numbered from 1."""
    kinds = {f.name: f.dataType.typeName() for f in roster.schema.fields}
    fields = [csv_field(c, "double" if kinds[c] in ("double", "float") else
                        "string" if kinds[c] == "string" else "integer") for c in EXPORT_COLUMNS]
    body = with_ordinal(roster.select(*EXPORT_COLUMNS), [F.col("passenger_id")], "__ord").select(
        (F.col("__ord") + 2).alias("line_no"), F.concat_ws(",", *fields).alias("line"))
    header = roster.sparkSession.createDataFrame([(1, LABELLED_HEADER)], "line_no long, line string")
    return header.unionByName(body)


def roster_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The current labelled roster as numbered CSV lines in the raw file format."""
    return roster_lines(labelled_passengers(spark, root))


def write_roster_csv(spark: SparkSession, root: str, out_base: str) -> str:
    """Write the export as CSV text with a single header line; returns the run folder."""
    return write_lines(roster_csv_export(spark, root), out_base)
