"""CSV extracts: scanning with null tokens and file order, and the CSV sink.

Published extracts are headed CSV files.  Every column is read as text (no
inference, so identifiers keep their leading zeros) and the usual null
spellings become real nulls.  Quoted fields may contain line breaks.  That
makes each file a single split; ``multiline=False`` lets Spark split large
files that are known to have no such field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carepulse.operators.relational import standardize_columns

# Texts that mean "no value" in published extracts, as a CSV reader with
# default settings treats them (the empty field included).
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Writer options that keep every value exactly: quotes doubled inside
# quoted values, and no trimming of outer blanks (Spark trims on write
# unless told not to).
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Columns that record where a row came from, in file order.
ORDER_COLUMNS = ("_source_file", "_source_block", "_source_row")


def read_extract_csv(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    null_tokens: tuple[str, ...] = NULL_TOKENS,
    renames: dict[str, str] | None = None,
    with_order: bool = False,
) -> DataFrame:
    """Read headed CSV extract(s) at ``path`` as text columns.

    Headers are standardised (see ``standardize_columns``), null tokens
    become nulls, doubled quotes inside quoted fields are honoured.  With
    ``with_order`` the file path, split start and a per-split increasing id
    are captured at the scan, so "first row in file order" stays defined
    after any shuffle.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
    )
    df = reader.csv(path)
    if with_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(ORDER_COLUMNS[0]),
            F.col("_metadata.file_block_start").alias(ORDER_COLUMNS[1]),
            F.monotonically_increasing_id().alias(ORDER_COLUMNS[2]),
        )
    data_cols = [c for c in df.columns if c not in ORDER_COLUMNS]
    order_cols = [c for c in df.columns if c in ORDER_COLUMNS]
    tokens = list(null_tokens)
    data = df.select(*[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in data_cols])
    names = standardize_columns(data, renames).columns
    return df.select(
        *[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(n) for c, n in zip(data_cols, names)],
        *order_cols,
    )


def file_order_key():
    """Sort-key struct of the order columns captured by ``read_extract_csv``."""
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV under folder ``path``, replacing it.

    Nulls become empty fields; quotes inside values are doubled; outer
    blanks are kept.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A table written by ``write_csv``, with its schema or, without one, as text.

    Gives the rows that were written, line breaks and quotes included, except that
    null and empty text become the same.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
    return (reader.schema(schema) if schema else reader).csv(path)
