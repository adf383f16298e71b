"""Reading MySQL-style SQL dumps of load-test runs.

A dump file arrives as lines (``file_name``, ``line_no``, ``text``). Only
``INSERT INTO `t` [(`c`, ...)] VALUES (...),(...);`` statements (in any case,
names with or without back quotes) into the run
tables (``scripts``, ``tx``, ``step``, ``object``) load rows; one statement
is one line. Column order comes from the statement's own column list, else
from the file's ``CREATE TABLE``; extra columns are dropped.

Everything is line-parallel: statements are split into tuples and tuples
into fields with quote-aware Java regular expressions (possessive, so a
multi-megabyte line neither backtracks nor overflows the stack), then typed
with ``try_cast``. Nothing is dropped silently:

* a tuple with a value that does not convert is a ``bad_value`` reject;
* a statement that does not parse to its end (cut off, say) is one
  ``unparsable`` reject and loads nothing. Completeness is proven by
  rebuilding the statement from the tuples found and comparing the text.

The file layouts (one small row per file and table) are broadcast after a
bounded size check, so the statement text itself is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadlens.operators.relations import checked_broadcast

# The four run tables a dump loads, with their columns and types in the
# order the typed tables use.
DUMP_TABLES: dict[str, list[tuple[str, T.DataType]]] = {
    "scripts": [("script_id", T.LongType()), ("title", T.StringType()), ("script_name", T.StringType())],
    "tx": [("tx_id", T.LongType()), ("script_id", T.LongType()), ("success", T.IntegerType()),
           ("err_msg", T.StringType()), ("start_ts", T.TimestampType())],
    "step": [("tx_id", T.LongType()), ("step_id", T.LongType()), ("step", T.IntegerType()),
             ("label", T.StringType()), ("time_active", T.LongType()), ("bytes", T.LongType()),
             ("start_ts", T.TimestampType())],
    "object": [("tx_id", T.LongType()), ("step_id", T.LongType()), ("path", T.StringType()),
               ("url", T.StringType()), ("time_active", T.LongType()), ("bytes", T.LongType()),
               ("start_ts", T.TimestampType())],
}

# A single-quoted SQL string: runs of plain characters, backslash escapes or
# doubled quotes, all possessive.
STRING = r"'(?:[^'\\]++|\\.|'')*+'"
# An unquoted value (number, NULL, ...).
ATOM = r"[^'(),]++"
FIELD = rf"(?:{STRING}|{ATOM})"
TUPLE = rf"\({FIELD}(?:,{FIELD})*+\)"
INSERT_TABLE = r"(?i)^INSERT\s+(?:IGNORE\s+)?INTO\s+(`(?:[^`]|``)+`|[^\s`(]+)"
# The statement head up to VALUES (table, optional column list); the tuples
# follow it, so the long remainder of the line is never scanned by this pattern.
INSERT_HEAD = INSERT_TABLE + r"\s*(?:\(([^)]*)\))?\s*VALUES\s*"

# Backslash escapes of MySQL string literals and what they stand for; any
# other escaped character stands for itself.
ESCAPES = {"\\0": "\u0000", "\\n": "\n", "\\r": "\r", "\\t": "\t", "\\b": "\b", "\\Z": "\u001a"}


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with a trailing carriage return removed."""
    return lines.select("file_name", "line_no", F.regexp_replace("text", "\r$", "").alias("text"))


def unescape_sql_string(quoted: Column) -> Column:
    """The value of a quoted SQL string literal (quotes removed, escapes undone).

    The body is cut into escape units (``\\x``, ``''``, plain runs) in one
    left-to-right pass, each unit is replaced by its value, and the units are
    joined, so ``\\\\n`` is a backslash and an ``n``, never a newline.
    """
    body = quoted.substr(F.lit(2), F.length(quoted) - 2)
    units = F.regexp_extract_all(body, F.lit(r"(\\.|''|[^\\']++)"), 1)

    def value(u: Column) -> Column:
        expr = F.when(u == F.lit("''"), F.lit("'"))
        for esc, val in ESCAPES.items():
            expr = expr.when(u == F.lit(esc), F.lit(val))
        return expr.when(u.startswith("\\"), u.substr(F.lit(2), F.lit(1))).otherwise(u)

    decoded = F.array_join(F.transform(units, value), "")
    needs = F.instr(body, "\\") > 0
    needs = needs | (F.instr(body, "''") > 0)
    return F.when(needs, decoded).otherwise(body)


def field_value(raw: Column) -> Column:
    """Text value of one raw field: NULL for the bare word NULL, quoted strings decoded."""
    trimmed = F.trim(raw)
    return (F.when(F.upper(trimmed) == F.lit("NULL"), F.lit(None).cast("string"))
            .when(trimmed.startswith("'"), unescape_sql_string(trimmed))
            .otherwise(trimmed))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampType):
        # MySQL datetimes carry no zone; they are read as UTC.
        return F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.trim(text).try_cast(dtype)


# --- layouts ---------------------------------------------------------------------


def table_schemas(lines: DataFrame) -> DataFrame:
    """Columns each file declares per table: ``file_name, table_name, ordinal, column_name, declared_type``.

    Only DDL lines are kept before the window that ties column lines to their
    ``CREATE TABLE``, so each window partition holds one file's DDL, not its data.
    """
    text = F.col("text")
    create_name = F.regexp_extract(text, r"^CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?`((?:[^`]|``)+)`", 1)
    is_create = text.rlike(r"^CREATE\s+TABLE\s")
    is_column = text.rlike(r"^\s+`")
    is_close = text.rlike(r"^\)")
    ddl = clean_lines(lines).where(is_create | is_column | is_close).select(
        "file_name", "line_no", "text",
        F.when(is_create, F.regexp_replace(create_name, "``", "`")).alias("_create"),
        is_column.alias("_is_column"), is_close.alias("_is_close"),
    )
    from pyspark.sql import Window

    running = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    ddl = ddl.select(
        "*",
        F.last(F.when(F.col("_create").isNotNull(), F.col("line_no")), ignorenulls=True).over(running)
        .alias("_create_line"),
        F.last(F.col("_create"), ignorenulls=True).over(running).alias("table_name"),
        F.last(F.when(F.col("_is_close"), F.col("line_no")), ignorenulls=True).over(running).alias("_close_line"),
    )
    cols = ddl.where(
        F.col("_is_column") & F.col("_create_line").isNotNull()
        & (F.col("_create_line") > F.coalesce(F.col("_close_line"), F.lit(-1)))
    )
    name = F.regexp_replace(F.regexp_extract(text, r"^\s+`((?:[^`]|``)+)`", 1), "``", "`")
    dtype = F.lower(F.regexp_extract(text, r"^\s+`(?:[^`]|``)+`\s+([A-Za-z]+(?:\([^)]*\))?)", 1))
    per_table = Window.partitionBy("file_name", "_create_line").orderBy("line_no")
    return cols.select(
        "file_name", "table_name",
        F.row_number().over(per_table).cast("int").alias("ordinal"),
        name.alias("column_name"), dtype.alias("declared_type"),
        "_create_line",
    )


def layouts(schemas: DataFrame) -> DataFrame:
    """Ordered column names per file and table, from the file's last ``CREATE TABLE`` of it."""
    last = schemas.groupBy("file_name", "table_name").agg(F.max("_create_line").alias("_last"))
    cols = schemas.join(last, on=["file_name", "table_name"], how="inner").where(
        F.col("_create_line") == F.col("_last"))
    return cols.groupBy("file_name", "table_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "column_name"))),
                    lambda s: s.getField("column_name")).alias("ddl_columns")
    )


# --- statements and tuples ----------------------------------------------------------


def _plain_name(name: Column) -> Column:
    """A table or column name without its back quotes, if it has any."""
    return F.regexp_replace(F.regexp_replace(name, "^`|`$", ""), "``", "`")


def insert_statements(lines: DataFrame, tables=tuple(DUMP_TABLES)) -> DataFrame:
    """INSERT lines into the run tables: table, own column list, VALUES text, completeness."""
    text = F.col("text")
    ins = clean_lines(lines).where(text.rlike(r"(?i)^INSERT\s"))
    table = _plain_name(F.regexp_extract(text, INSERT_TABLE, 1))
    head = F.regexp_extract(text, INSERT_HEAD, 0)
    col_list = F.regexp_extract(text, INSERT_HEAD, 2)
    body = F.rtrim(text.substr(F.length(head) + F.lit(1), F.length(text)))
    ins = ins.select("file_name", "line_no", table.alias("table_name"), col_list.alias("_col_list"),
                     body.alias("_body"), (F.length(head) > 0).alias("_header_ok"))
    ins = ins.where(F.col("table_name").isin(*tables))
    own_cols = F.when(
        F.length(F.trim(F.col("_col_list"))) > 0,
        F.transform(F.split(F.col("_col_list"), ","), lambda c: _plain_name(F.trim(c))),
    )
    tuples = F.regexp_extract_all(F.col("_body"), F.lit(f"({TUPLE})"), 1)
    rebuilt = F.concat(F.array_join(tuples, ","), F.lit(";"))
    complete = F.col("_header_ok") & (F.size(tuples) > 0) & (rebuilt == F.col("_body"))
    return ins.select("file_name", "line_no", "table_name", own_cols.alias("own_columns"),
                      tuples.alias("tuples"), complete.alias("complete"))


def statement_tuples(statements: DataFrame, file_layouts: DataFrame) -> DataFrame:
    """One row per tuple of a complete statement (raw fields and column names), and one
    row with ``complete`` false and no tuple for each statement that does not parse."""
    small = checked_broadcast(file_layouts, max_rows=1_000_000)
    st = statements.join(small, on=["file_name", "table_name"], how="left")
    st = st.select("file_name", "line_no", "table_name", "complete",
                   F.coalesce(F.col("own_columns"), F.col("ddl_columns")).alias("columns"),
                   F.posexplode_outer(F.when(F.col("complete"), F.col("tuples"))).alias("_pos", "tuple_text"))
    inner = F.col("tuple_text").substr(F.lit(2), F.length("tuple_text") - 2)
    fields = F.regexp_extract_all(inner, F.lit(f"({STRING}|{ATOM})"), 1)
    return st.select("file_name", "line_no", "table_name", "complete", "columns",
                     (F.col("_pos") + 1).cast("bigint").alias("tuple_no"), "tuple_text",
                     fields.alias("fields"))


def typed_tuples(tuples: DataFrame, table: str) -> DataFrame:
    """Tuples of one table typed to its schema, with ``bad`` set when a value does not convert."""
    t = tuples.where((F.col("table_name") == table) & F.col("complete"))
    target = DUMP_TABLES[table]
    cols = []
    bad = (F.col("columns").isNull() | (F.size("fields") != F.size("columns")))
    for name, dtype in target:
        idx = F.array_position(F.col("columns"), F.lit(name))
        raw = F.when(idx > 0, F.element_at(F.col("fields"), idx.cast("int")))
        text = field_value(raw)
        value = _typed(text, dtype)
        bad = bad | (text.isNotNull() & value.isNull())
        cols.append(value.alias(name))
    return t.select("file_name", "line_no", "tuple_no", "tuple_text", *cols, bad.alias("bad"))


@dataclass(frozen=True)
class ParsedDump:
    """The typed tables, rejects and layouts of a set of dump files."""

    tables: dict[str, DataFrame]
    rejects: DataFrame
    schemas: DataFrame
    files: DataFrame

    def rows(self, table: str) -> DataFrame:
        """Loaded rows of ``table`` with their ``file_name``."""
        return self.tables[table]

    def load_counts(self) -> DataFrame:
        """Rows loaded and rejected per file and table (four rows per file)."""
        loaded = None
        for name, df in self.tables.items():
            part = df.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded")).withColumn(
                "table_name", F.lit(name))
            loaded = part if loaded is None else loaded.unionByName(part)
        rejected = self.rejects.groupBy("file_name", "table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
        names = F.explode(F.array(*[F.lit(t) for t in self.tables])).alias("table_name")
        grid = self.files.select("file_name", names)
        out = grid.join(loaded, on=["file_name", "table_name"], how="left").join(
            rejected, on=["file_name", "table_name"], how="left")
        return out.select("file_name", "table_name",
                          F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                          F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"))


def parse_dump(lines: DataFrame, tables=tuple(DUMP_TABLES), staging: str | None = None) -> ParsedDump:
    """Parse dump lines into typed run tables (each with ``file_name``) and rejects.

    With ``staging``, the split statements (the regular-expression work) are
    written there once and every output reads them back, instead of each
    output parsing the text again; the written table also cuts the lineage.
    """
    schemas = table_schemas(lines)
    pieces = statement_tuples(insert_statements(lines, tables), layouts(schemas))
    if staging is not None:
        pieces.write.mode("overwrite").parquet(staging)
        pieces = lines.sparkSession.read.parquet(staging)
    typed = {}
    bad_parts = []
    for name in tables:
        tt = typed_tuples(pieces, name)
        typed[name] = tt.where(~F.col("bad")).select("file_name", *[c for c, _ in DUMP_TABLES[name]])
        bad_parts.append(tt.where(F.col("bad")).select(
            "file_name", "line_no", "tuple_no", F.lit(name).alias("table_name"),
            F.lit("bad_value").alias("reason"), "tuple_text"))
    unparsable = pieces.where(~F.col("complete")).select(
        "file_name", "line_no", F.lit(None).cast("bigint").alias("tuple_no"), "table_name",
        F.lit("unparsable").alias("reason"), F.lit(None).cast("string").alias("tuple_text"))
    rejects = unparsable
    for p in bad_parts:
        rejects = rejects.unionByName(p)
    files = lines.select("file_name").distinct()
    return ParsedDump(typed, rejects, schemas, files)


def dump_table_schemas(lines: DataFrame) -> DataFrame:
    return table_schemas(lines).drop("_create_line")
