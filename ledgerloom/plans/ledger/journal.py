"""Shared loaders that read the ledger exports and drop their trailer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions import amount_or_zero
from ledgerloom.operators import Measure, drop_trailer_rows
from ledgerloom.sources import load_table

USD = Measure("Reporting USD Amount", "reporting_usd_amount")
MEASURES = (
    Measure("Transactional Amount", "transactional_amount"),
    Measure("Functional Amount", "functional_amount"),
    USD,
)

# Each export ends with one grand total row per measure.
TRAILER_ROWS = 3


def journal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per journal line and measure."""
    return drop_trailer_rows(load_table(spark, data_dir, "ledger_export"), TRAILER_ROWS)


def usd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per journal line, with its reporting amount as ``usd`` (0 if it cannot be parsed)."""
    rows = journal_rows(spark, data_dir).filter(col("measure_name") == USD.name)
    return rows.withColumn("usd", amount_or_zero("measure_value"))
