"""Read monthly series from CSV files with a header, lines like ``"2-07",512.4`` and a footer.

The files are read as text instead of with the CSV reader, so that every rejected line can be
quarantined unchanged, with its line number and rejection reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskcast.session import materialize
from deskcast.sources.schemas import conform_to_schema

# A period's year digit is an offset from this year.
BASE_YEAR = 1900

# Each field may be double-quoted; the quotes must be balanced.
_PERIOD_PATTERN = r'\A("?)[0-9]-(?:0?[1-9]|1[0-2])\1'
_NUMBER_PATTERN = r'("?)-?[0-9]+(?:\.[0-9]+)?\2'
_LINE_END_PATTERN = r"\r?\z"
_DATA_LINE_PATTERN = f"{_PERIOD_PATTERN},{_NUMBER_PATTERN}{_LINE_END_PATTERN}"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``*.csv`` files in a directory as numbered lines with the ``series_lines`` schema.

    ``<number>.csv`` uses that number as its series id; other files use the ``xxhash64`` of their
    name. Large files are read in blocks, with line numbers continuing across blocks.
    """
    text = spark.read.text(input_dir, lineSep="\n", pathGlobFilter="*.csv")
    if text.isEmpty():
        raise FileNotFoundError(f"{input_dir} holds no CSV file with any line.")
    file_name = F.col("_metadata.file_name")
    numeric_id = F.regexp_extract(file_name, r"^(0|-?[1-9][0-9]*)\.csv$", 1).try_cast(
        "long"
    )
    lines = materialize(
        text.select(
            F.coalesce(numeric_id, F.xxhash64(file_name)).alias("series_id"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    blocks = lines.groupBy("series_id", "block").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("series_id").orderBy("block"))
    block_offsets = blocks.withColumn("shift", last_line_no - F.col("last_serial"))
    line_no = (F.col("serial") + F.col("shift")).cast("int")
    numbered = lines.join(block_offsets, ["series_id", "block"]).withColumn(
        "line_no", line_no
    )
    return conform_to_schema("series_lines", numbered)


def parse_period_start(period: Column, base_year: int = BASE_YEAR) -> Column:
    """Parse a valid period into its start date, e.g. ``2-07`` into 1 July 1902."""
    year = F.substring(period, 1, 1).try_cast("int")
    month = F.substring(period, 3, 2)
    return F.make_date(year + base_year, month.try_cast("int"), F.lit(1))


def parse_points(lines: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Parse lines into typed points and deduplicate by file and month, keeping the last one."""
    valid_lines = lines.where(
        (F.col("line_no") != 1) & F.col("line").rlike(_DATA_LINE_PATTERN)
    )
    period, value = (
        F.btrim(F.substring_index("line", ",", side), F.lit('"\r')) for side in (1, -1)
    )
    return valid_lines.groupBy(
        "series_id", parse_period_start(period, base_year).alias("ts")
    ).agg(
        F.max_by(value.try_cast("double"), "line_no").alias("y"),
        F.max("line_no").alias("line_no"),
    )


def get_rejected_lines(lines: DataFrame, points: DataFrame) -> DataFrame:
    """Return non-header lines missing from the parsed ``points``, with the rejection reason."""
    line = F.col("line")
    reason = (
        F.when(line.isin("", "\r"), "blank")
        .when(~line.rlike(f"{_PERIOD_PATTERN}(?:,|{_LINE_END_PATTERN})"), "bad_period")
        .when(~line.rlike(_DATA_LINE_PATTERN), "bad_value")
        .otherwise("superseded")
    )
    body = lines.where(F.col("line_no") != 1).distinct()
    return body.join(points, ["series_id", "line_no"], "left_anti").withColumn(
        "reason", reason
    )
