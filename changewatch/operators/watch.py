"""The watchlist: which product codes the monitor checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changewatch.functions import normalize_code
from changewatch.operators.reduce import first_by

CODE_COLUMN = "Drug_code"


class MissingCodeColumn(ValueError):
    """The watch sheet has no column named exactly ``Drug_code``."""


def require_code_column(watchlist: DataFrame, column: str = CODE_COLUMN) -> DataFrame:
    """Fail unless a column is named exactly ``column``.

    Spark resolves column names case-insensitively, so the test is on the
    exact names of the schema: ``drug_code`` or ``DRUG_CODE`` do not count.
    """
    if column not in watchlist.columns:
        raise MissingCodeColumn(
            f"the watchlist needs a column named exactly {column!r}; "
            f"found {watchlist.columns}")
    return watchlist


def watchlist_scan(watchlist: DataFrame, column: str = CODE_COLUMN) -> DataFrame:
    """Watch-sheet rows as stored: ``row_id, source_file, sheet_row, Drug_code``.

    Nothing is trimmed or retyped; the read fails without the code column.
    """
    require_code_column(watchlist, column)
    return watchlist.select("row_id", "source_file", "sheet_row",
                            F.col(column).cast("string").alias(CODE_COLUMN))


def normalized_codes(watchlist: DataFrame, column: str = CODE_COLUMN) -> DataFrame:
    """``row_id, drug_code`` with the code stripped of Unicode white space."""
    require_code_column(watchlist, column)
    return watchlist.select("row_id", normalize_code(F.col(column)).alias("drug_code"))


def _usable(code: str = "drug_code"):
    return F.col(code).isNotNull() & (F.col(code) != "")


def watchlist_ingest(watchlist: DataFrame, column: str = CODE_COLUMN) -> DataFrame:
    """Distinct usable codes with ``n_rows, n_files, first_row_id``.

    A map-side partial aggregate runs before the shuffle, so a code typed on
    a great many rows costs one partial row per input partition.
    """
    require_code_column(watchlist, column)
    rows = (watchlist
            .select("row_id", "source_file", normalize_code(F.col(column)).alias("drug_code"))
            .where(_usable()))
    return rows.groupBy("drug_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        # A code appears in few files: a set per partial group counts them
        # in one shuffle, without the distinct-aggregate rewrite.
        F.size(F.collect_set("source_file")).cast("bigint").alias("n_files"),
        F.min("row_id").alias("first_row_id"),
    )


def distinct_codes(watchlist: DataFrame, column: str = CODE_COLUMN) -> DataFrame:
    """The distinct usable codes, as the monitor requests them."""
    return normalized_codes(watchlist, column).where(_usable()).select("drug_code").distinct()


def watchlist_rejects(watchlist: DataFrame, column: str = CODE_COLUMN) -> DataFrame:
    """Rows without a usable code, with ``reason`` ``null`` or ``blank``."""
    require_code_column(watchlist, column)
    code = normalize_code(F.col(column))
    return (watchlist
            .where(code.isNull() | (code == ""))
            .select("row_id", "source_file", "sheet_row",
                    F.when(F.col(column).isNull(), F.lit("null"))
                    .otherwise(F.lit("blank")).alias("reason")))


def alerts_by_file(changes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each change once for every watch spreadsheet that lists the code.

    Brand and company are those of the spreadsheet's first row for the code.  A
    code that no spreadsheet lists gives no row.
    """
    listed = watchlist.select("source_file", "row_id", "brand_name", "company", normalize_code(CODE_COLUMN).alias("drug_code"))
    listed = first_by(listed.where(_usable()), ["source_file", "drug_code"], [F.col("row_id")], ["brand_name", "company"])
    return changes.join(listed, "drug_code").select("run_id", "source_file", "drug_code", "brand_name", "company",
                                                    "pm_update_date", "pm_update_date_old", "dpd_url")
