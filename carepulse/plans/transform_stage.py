"""The transform stage as one job: raw extracts in, four processed tables out.

The inputs are checked before anything is written.  Tables are written in
dependency order and each later table is built from the *written* copy of
the one before (detail -> master -> state summary), so lineage is cut at
every step: a lost executor never recomputes the whole chain, and nothing
has to be cached.  Every table is written in overwrite mode, so a rerun
after an interruption replaces partial output with the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carepulse.plans.cleaning import clean_hospitals, clean_readmissions, clean_spending, clean_timely_care
from carepulse.plans.master import build_hospital_master, build_state_summary
from carepulse.sources.csv import ORDER_COLUMNS, WRITE_OPTIONS, file_order_key, read_csv_table, read_extract_csv
from carepulse.sources.tables import table_exists

# Column that orders spending listings when the extract has no line number.
FILE_ORDER = "_file_order"

# Raw inputs of the transform stage.
REQUIRED_INPUTS = ("hospital_general_info", "readmissions", "timely_effective_care", "medicare_spending")

# Processed tables, in the order they are written.
PROCESSED_TABLES = ("readmissions_detail", "hospital_master", "timely_effective_care", "state_summary")


class MissingInputError(FileNotFoundError):
    """Raised before any write when raw inputs are missing."""

    def __init__(self, missing: list[str]):
        super().__init__(f"missing raw input(s): {', '.join(missing)}")
        self.missing = missing


def _write_counted(df: DataFrame, path: str, name: str, fmt: str) -> int:
    observed = Observation(f"written_{name}")
    writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**WRITE_OPTIONS)
    writer.save(path)
    return int(observed.get["rows"])


def _read_raw(spark: SparkSession, path: str, fmt: str, keep_file_order: bool = False) -> DataFrame:
    """A raw extract; CSV extracts are read as text with null tokens, and
    with ``keep_file_order`` their file order is kept as one sortable column."""
    if fmt != "csv":
        return spark.read.format(fmt).load(path)
    df = read_extract_csv(spark, path, with_order=keep_file_order)
    if keep_file_order:
        df = df.withColumn(FILE_ORDER, file_order_key()).drop(*ORDER_COLUMNS)
    return df


class WrittenTable(NamedTuple):
    rows: int
    schema: StructType


def write_hospital_tables(
    hospitals: DataFrame,
    readmissions: DataFrame,
    spending: DataFrame,
    output_dir: str,
    fmt: str = "parquet",
    order_by: str = "source_line",
) -> dict[str, WrittenTable]:
    """Build the readmissions detail, the hospital master and the state summary from the
    raw extracts, each from the written copy of the one before, under ``output_dir``."""
    written: dict[str, WrittenTable] = {}

    def write(name: str, table: DataFrame) -> DataFrame:
        path = f"{output_dir.rstrip('/')}/{name}"
        written[name] = WrittenTable(_write_counted(table, path, name, fmt), table.schema)
        if fmt == "csv":
            return read_csv_table(table.sparkSession, path, table.schema)
        return table.sparkSession.read.schema(table.schema).format(fmt).load(path)

    detail = write("readmissions_detail", clean_readmissions(readmissions))
    master = build_hospital_master(clean_hospitals(hospitals), detail, clean_spending(spending), order_by)
    write("state_summary", build_state_summary(write("hospital_master", master)))
    return written


def build_processed_tables(
    spark: SparkSession,
    inputs: Mapping[str, str],
    output_dir: str,
    input_format: str = "parquet",
    output_format: str = "parquet",
) -> DataFrame:
    """Check the four raw inputs (name -> path), build and write the four
    processed tables under ``output_dir`` and return ``table_name, rows``.

    Formats are any Spark file format; ``csv`` inputs are read as text with
    the usual null spellings as nulls, and spending listings without a line
    number keep their file order for first-listing selection.

    Raises ``MissingInputError`` naming every missing input before writing.
    """
    missing = [
        name for name in REQUIRED_INPUTS if name not in inputs or not table_exists(spark, inputs[name], input_format)
    ]
    if missing:
        raise MissingInputError(missing)

    def read(name: str, keep_file_order: bool = False) -> DataFrame:
        return _read_raw(spark, inputs[name], input_format, keep_file_order)

    with ThreadPoolExecutor(max_workers=1) as pool:
        # The timely table depends on nothing else; it is written while the
        # detail -> master -> state summary chain runs.
        timely = pool.submit(
            _write_counted,
            clean_timely_care(read("timely_effective_care")),
            f"{output_dir.rstrip('/')}/timely_effective_care",
            "timely_effective_care",
            output_format,
        )
        spending = read("medicare_spending", keep_file_order=True)
        order_by = "source_line" if "source_line" in spending.columns else FILE_ORDER
        if order_by == "source_line" and input_format == "csv":
            spending = spending.withColumn("source_line", F.col("source_line").try_cast("long"))
        written = write_hospital_tables(
            read("hospital_general_info"), read("readmissions"), spending, output_dir, output_format, order_by
        )
        counts = {name: table.rows for name, table in written.items()}
        counts["timely_effective_care"] = timely.result()
    return spark.createDataFrame(
        [(name, counts[name]) for name in ("hospital_master", "readmissions_detail", "timely_effective_care",
                                           "state_summary")],
        "table_name string, rows bigint",
    )
