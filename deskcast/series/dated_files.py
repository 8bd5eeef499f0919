"""Series delivered as CSV files with ordinary dates, such as ``01/31/2018,5.2e3``.

The caller names the date format as a Spark datetime pattern. Headers and footers need no special
place: they are lines whose first field is no such date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.functions.numbers import finite

_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_lines(lines: DataFrame, date_format: Column | str) -> DataFrame:
    """Parse each line into a date ``ts`` and a finite value ``y``, each null if missing or invalid.

    ``date_format`` is one pattern for all files or a column of per-file patterns. A date without a
    day defaults to the first of the month. Spaces and double quotes around a field are trimmed.
    """
    fields = F.split("line", ",", 2)
    raw_date, raw_value = (
        F.btrim(F.get(fields, index), F.lit('" \r')) for index in (0, 1)
    )
    value = F.when(raw_value.rlike(_NUMBER_PATTERN), raw_value.try_cast("double"))
    parsed_cols = {
        "ts": F.call_function("try_to_date", raw_date, F.lit(date_format)),
        "y": value,
    }
    parsed = lines.withColumns(parsed_cols).withColumn("y", finite("y"))
    return parsed.select("series_id", "line_no", "line", "ts", "y")


def get_latest_points(parsed: DataFrame) -> DataFrame:
    """Deduplicate by file and date, keeping the value from the last of ``n_lines`` valid lines."""
    return (
        parsed.dropna(subset=["ts", "y"])
        .groupBy("series_id", "ts")
        .agg(F.max_by("y", "line_no").alias("y"), F.count("*").alias("n_lines"))
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return lines with an invalid date or value, along with the rejection reason."""
    reason = F.when(F.col("ts").isNull(), "bad_date").when(
        F.col("y").isNull(), "bad_value"
    )
    return parsed.withColumn("reason", reason).dropna(subset="reason").drop("ts", "y")


def unmatched_files(parsed: DataFrame) -> DataFrame:
    """Return files in which no line matches the date format, along with their line counts."""
    files = parsed.groupBy("series_id").agg(
        F.count("*").alias("n_lines"), F.max("ts").alias("ts")
    )
    return files.where(F.col("ts").isNull()).drop("ts")
