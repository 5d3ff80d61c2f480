"""UTF-8 CSV reading and writing with lossless round trips.

Null is written as an empty field and the empty string as ``""``. Whitespace, quotes and line
breaks are preserved.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header row."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV with an explicit schema, failing on a mismatched header or a malformed row."""
    # Spark also reads "" as null unless nullValue is set to a sentinel that matches no field.
    options = {
        "nullValue": uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
        **_CSV_OPTIONS,
    }
    return spark.read.options(**options).csv(path, schema, mode="FAILFAST")
