"""Typed result tables, keyed updates and report exports.

Every writer replaces its target (``mode("overwrite")``) so a rerun gives the
same outputs, and returns what it reads back, so callers see what is stored.
Stored doubles are rounded half-up to 4 places, the precision of the result
tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.functions import cell_text, stored_precision, zero_if_missing
from loadlens.operators.relations import join_null_safe

SUMMARY_TABLE = [("label", "string"), ("n", "bigint"), ("min_s", "double"), ("max_s", "double"),
                 ("avg_s", "double"), ("p85_s", "double"), ("p90_s", "double"), ("p95_s", "double"),
                 ("std_s", "double"), ("avg_bytes", "double")]
API_TABLE = [("label", "string"), ("path", "string"), ("avg_ms", "double"), ("min_ms", "double"),
             ("max_ms", "double"), ("std_ms", "double"), ("avg_bytes", "double")]

# Display headers of the exported summary, in export order, by column.
SUMMARY_HEADERS = [("label", "Steps"), ("n", "Count"), ("min_s", "Min"), ("max_s", "Max"), ("avg_s", "Avg"),
                   ("p85_s", "85th"), ("p90_s", "90th"), ("p95_s", "95th"), ("std_s", "Std Dev"),
                   ("avg_bytes", "Avg Bytes")]
# Display headers of the report sections.
REPORT_HEADERS = {
    "overall": [("label", "Steps"), ("script_name", "ScriptName"), ("n", "Count"), ("min_s", "Min"),
                ("max_s", "Max"), ("avg_s", "Avg"), ("std_s", "Std Dev"), ("avg_bytes", "Avg Bytes"),
                ("p85_s", "85th"), ("p90_s", "90th"), ("p95_s", "95th")],
    "errors": [("err_msg", "Error Message"), ("err_count", "Error Count"), ("script_id", "Script ID"),
               ("script_name", "Script Name")],
    "breakdown": [("label", "Step"), ("path", "Path"), ("url", "URL"), ("tx_id", "Transaction"),
                  ("time_active", "Time Active"), ("script_id", "Script ID"), ("script_name", "Script Name")],
}


def _typed(df: DataFrame, layout, zero_missing: bool = False) -> DataFrame:
    cols = []
    for name, dtype in layout:
        c = F.col(name).cast(dtype)
        if dtype == "double":
            c = stored_precision(c)
            if zero_missing:
                c = zero_if_missing(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def summary_table_sink(spark: SparkSession, summary: DataFrame, path: str) -> DataFrame:
    """Store the per-label summary with fixed types, doubles at 4 places; read it back."""
    _typed(summary, SUMMARY_TABLE).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def api_table_sink(spark: SparkSession, breakdown: DataFrame, path: str) -> DataFrame:
    """Store the API breakdown with fixed types, 4 places, missing values as 0; read it back."""
    _typed(breakdown, API_TABLE, zero_missing=True).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def percentile_update(spark: SparkSession, summary_path: str, percentiles: DataFrame, new_path: str,
                      columns=("p85_s", "p90_s", "p95_s")) -> DataFrame:
    """Keyed update of the percentile columns, written as a new version of the table.

    A row whose label equals a percentile row's label (NULL equals NULL) takes
    its values; other rows keep theirs; percentile labels absent from the
    summary add no row. Parquet files are immutable, so the updated table is
    written to ``new_path`` rather than in place.
    """
    summary = spark.read.parquet(summary_path)
    updates = percentiles.select("label", *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = join_null_safe(summary, updates, ["label"], how="left")
    out = joined.select(*[
        F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast(summary.schema[c].dataType).alias(c) if c in columns
        else F.col(c)
        for c in summary.columns
    ])
    out.write.mode("overwrite").parquet(new_path)
    return spark.read.parquet(new_path)


# Text cells keep outer white space, quotes and line breaks.
CSV_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quote": '"', "escape": '"'}
# A sign for NULL of its own keeps it apart from empty text.
CSV_REPORT = {**CSV_TEXT, "nullValue": "\\N", "multiLine": True}


def export_with_headers(df: DataFrame, headers, out: str) -> None:
    """Write ``df`` as one comma-separated file with display headers.

    Columns are picked by name; numbers are written without exponents and
    NULL as an empty cell. A summary has one row per label, so one file
    (one writing task) is bounded by the number of labels.
    """
    cols = []
    for name, header in headers:
        dtype = df.schema[name].dataType.typeName()
        c = cell_text(name) if dtype in ("double", "float", "decimal") else F.col(name).cast("string")
        cols.append(c.alias(header))
    (df.select(*cols).coalesce(1).write.mode("overwrite")
     .options(**CSV_TEXT).option("nullValue", "").option("emptyValue", "\"\"").csv(out))


def summary_export(spark: SparkSession, table_path: str, out: str) -> None:
    """Export the stored summary table as text with its display headers."""
    export_with_headers(spark.read.parquet(table_path), SUMMARY_HEADERS, out)


def report_export(spark: SparkSession, sections: Mapping[str, DataFrame], out: str, fmt: str = "parquet") -> DataFrame:
    """Write each section to ``out/<section>`` in ``fmt``; return rows written per section, read back.

    Sections keep their plain column names; an empty section is still written
    with its schema.
    """
    counts = []
    for name, df in sections.items():
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.options(**CSV_REPORT)
        writer.save(f"{out}/{name}")
        reader = spark.read.format(fmt).schema(df.schema)
        if fmt == "csv":
            reader = reader.options(**CSV_REPORT)
        counts.append((name, reader.load(f"{out}/{name}").count()))
    return spark.createDataFrame(counts, "section string, n_rows bigint")
