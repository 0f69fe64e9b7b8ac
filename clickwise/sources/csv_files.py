"""Tables as CSV files with a header, for tools that don't read Parquet.

Every value survives the way there and back: an empty text is quoted and NULL
isn't, quotes are doubled, spaces and line breaks are kept, and timestamps carry
microseconds and their offset from UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as a folder of CSV files; fails if the path exists.

    A text can hold line breaks, so a file can't be split when it is read:
    ``rows_per_file`` keeps files small enough for one task.
    """
    df.write.options(**_FORMAT, maxRecordsPerFile=rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_csv` wrote, with the table's schema.

    Spark turns every text equal to ``nullValue`` into NULL, quoted or not, so
    reading names one that no field holds; missing fields are NULL all the same.
    """
    options = _FORMAT | {"nullValue": "\0", "emptyValue": "", "multiLine": True, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)


def content_digest(df: DataFrame) -> tuple[int, int]:
    """Number of rows and sum of their hashes: equal for equal tables, in whatever order."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV, check that the files hold the same rows and return them as read back."""
    write_csv(df, path)
    back = read_csv(df.sparkSession, path, df.schema)
    if content_digest(back) != content_digest(df):
        raise ValueError(f"{path} doesn't read back as it was written")
    return back
