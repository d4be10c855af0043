"""Sensor metadata from CSV text lines.

The metadata file arrives as lines (`line_no`, `line`). Each line is split
on commas outside double quotes, validated field by field with built-in
expressions, and the accepted line with the greatest `line_no` wins per
serial number. Rejected lines are kept for someone to fix at the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.keyed import latest_per_key
from telemetra.schemas import META_COLUMNS, META_HEADER, META_KEY

# A comma outside double quotes: an even number of quotes follows it.
CSV_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# Metadata timestamps: `yyyy-MM-dd HH:mm:ss+hhmm`.
META_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{4}$"
META_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssZ"
INTEGER_PATTERN = r"^[+-]?\d+$"

DATE_FIELDS = ("deploy_date", "main_date", "manuf_date")
INT_FIELDS = ("floor", "hive_num")


def _typed(name: str, raw: Column) -> Column:
    if name in DATE_FIELDS:
        return F.when(raw.rlike(META_TIME_PATTERN),
                      F.try_to_timestamp(raw, F.lit(META_TIME_FORMAT)))
    if name in INT_FIELDS:
        return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("int"))
    if name == "retired":
        lowered = F.lower(raw)
        return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))
    return raw


def parse_meta_lines(lines: DataFrame) -> DataFrame:
    """Parse each metadata line; adds the 13 typed columns, `skip` and `accepted`.

    Header lines and blank lines are marked with `skip`. A line is accepted
    when it has exactly 13 fields, a non-empty serial number, and every
    non-empty date, integer and boolean field parses. Fields enclosed in
    double quotes lose the quotes (a doubled quote inside stands for one);
    empty fields are NULL; text fields stay exactly as written.

    The steps are separate projections over an array of fields, so each
    field is split and unquoted once.
    """
    fields = F.split(F.col("line"), CSV_SEPARATOR, -1)
    unquoted = F.transform(fields, lambda f: F.when(
        f.rlike(r'^".*"$'),
        F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"')).otherwise(f))
    staged = lines.select("line_no", "line", unquoted.alias("_f"))
    raw = staged.select(
        "line_no", "line", F.size("_f").alias("_n"),
        *[F.nullif(F.get(F.col("_f"), i), F.lit("")).alias(f"_r{i}")
          for i in range(len(META_COLUMNS))])
    typed = raw.select(
        "line_no", "line", "_n", *[f"_r{i}" for i in range(len(META_COLUMNS))],
        *[_typed(name, F.col(f"_r{i}")).alias(name) for i, name in enumerate(META_COLUMNS)])
    ok = (F.col("_n") == F.lit(len(META_COLUMNS))) & F.col("serial_number").isNotNull()
    for i, name in enumerate(META_COLUMNS):
        if name in DATE_FIELDS + INT_FIELDS + ("retired",):
            ok = ok & (F.col(f"_r{i}").isNull() | F.col(name).isNotNull())
    skip = (F.col("line") == F.lit(META_HEADER)) | F.col("line").rlike(r"^\s*$")
    return typed.select("line_no", "line", *META_COLUMNS, skip.alias("skip"),
                        (~skip & ok).alias("accepted"))


def load_sensor_meta(lines: DataFrame) -> DataFrame:
    """The sensor_meta table: per serial number, its accepted line with the greatest line_no."""
    parsed = parse_meta_lines(lines).where("accepted")
    latest = latest_per_key(parsed.select("line_no", *META_COLUMNS), META_KEY, ["line_no"])
    return latest.select(*META_COLUMNS)


def meta_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither header nor blank and that the loader rejects."""
    parsed = parse_meta_lines(lines)
    return parsed.where(~F.col("skip") & ~F.col("accepted")).select("line_no", "line")


def read_meta_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a metadata CSV file as (`line_no`, `line`), numbered in file order.

    The whole file is one text partition per file split; numbering uses the
    file position of each line, so it needs no shuffle.
    """
    text = spark.read.option("wholetext", "false").text(path)
    # A byte-order mark at the start of a file is not part of its first line.
    line = F.regexp_replace(F.col("value"), "^\ufeff", "")
    return (text.withColumn("line_no", F.monotonically_increasing_id())
            .select("line_no", line.alias("line")))
