"""DE sheet loads: pick each workbook's current version of the named sheet.

``de_sheets`` holds one row per spreadsheet row of one load (``batch_id``) of
one workbook sheet.  Workbooks are reloaded, sometimes with an older file
version arriving late, and retried writes repeat rows.  The *current* rows of
a workbook are those of the load of the DE sheet with the greatest
``modified_at`` (ties to the greatest ``batch_id``), each (batch_id, row_idx)
once.

Scale: the load choice aggregates the big table down to one row per load
(map-side partial aggregation, a tiny shuffle); the rows are then semi-joined
to the chosen loads, which adaptive execution broadcasts when its measured
size allows.  The big table is shuffled only once, by (batch_id, row_idx),
to drop retried copies, which spreads even a workbook holding a large share
of all rows over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichspark.functions.paths import sample_from_path

#: Name of the sheet that holds the differential-expression table.
DE_SHEET = "differential_expression sel col"
#: Cluster numbers a DE sheet can carry.
CLUSTERS = (1, 2, 3, 4)


def fc_col(c: int) -> str:
    return f"cluster_{c}_log2_fold_change"


def p_col(c: int) -> str:
    return f"cluster_{c}_adjusted_p_value"


WIDE_COLUMNS = (
    ["feature_name"]
    + [fc_col(c) for c in CLUSTERS]
    + [p_col(c) for c in CLUSTERS]
)


def sheet_loads(de_sheets: DataFrame, sheet: str = DE_SHEET) -> DataFrame:
    """One row per load of the named sheet, with the clusters it carries.

    ``present_c`` is true when some row of the load has a value in either of
    cluster c's two columns.
    """
    rows = de_sheets.filter(F.col("sheet") == F.lit(sheet))
    aggs = [F.max("modified_at").alias("modified_at")]
    for c in CLUSTERS:
        aggs.append(
            F.bool_or(F.col(fc_col(c)).isNotNull() | F.col(p_col(c)).isNotNull())
            .alias(f"present_{c}")
        )
    return rows.groupBy("file_path", "batch_id").agg(*aggs)


def current_loads(de_sheets: DataFrame, sheet: str = DE_SHEET) -> DataFrame:
    """The current load of each workbook: greatest modified_at, then batch_id.

    The choice is a window over the per-load aggregate (one row per load),
    so the big table is scanned once for it.
    """
    newest = Window.partitionBy("file_path").orderBy(
        F.col("modified_at").desc(), F.col("batch_id").desc())
    return (
        sheet_loads(de_sheets, sheet)
        .withColumn("_rn", F.row_number().over(newest))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def current_rows(de_sheets: DataFrame, sheet: str = DE_SHEET,
                 keep_load_columns: bool = False, keep_copies: bool = False) -> DataFrame:
    """The current rows of every workbook, wide, values untouched.

    With ``keep_copies`` a row that a retried write repeats comes as often as it is
    there, which saves a shuffle where copies do no harm.

    Columns: ``sample, file_path, batch_id, row_idx`` and the sheet columns;
    with ``keep_load_columns`` also ``present_1..4`` of the load.
    """
    loads = current_loads(de_sheets, sheet).select(
        "batch_id", *[f"present_{c}" for c in CLUSTERS]
    )
    rows = (
        de_sheets.filter(F.col("sheet") == F.lit(sheet))
        .select("file_path", "batch_id", "row_idx", *WIDE_COLUMNS)
        .join(loads, "batch_id", "inner")
    )
    if not keep_copies:
        rows = rows.dropDuplicates(["batch_id", "row_idx"])
    rows = rows.withColumn("sample", sample_from_path("file_path"))
    cols = ["sample", "file_path", "batch_id", "row_idx", *WIDE_COLUMNS]
    if keep_load_columns:
        cols += [f"present_{c}" for c in CLUSTERS]
    return rows.select(*cols)


def read_de_workbooks(de_sheets: DataFrame, sheet: str = DE_SHEET) -> DataFrame:
    """The named DE sheet of each workbook's current version, wide.

    Names are not trimmed or re-cased; NaN and inf stay.  Sheets with other
    names, near misses in case or white space included, are ignored.
    """
    cols = ["sample", "file_path", "batch_id", "row_idx", "feature_name"]
    cols += [fc_col(c) for c in CLUSTERS] + [p_col(c) for c in CLUSTERS]
    return current_rows(de_sheets, sheet).select(*cols)


def workbook_samples(de_sheets: DataFrame) -> DataFrame:
    """One row per distinct workbook path with its sample id."""
    return (
        de_sheets.select("file_path").distinct()
        .withColumn("sample", sample_from_path("file_path"))
    )
