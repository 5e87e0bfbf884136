"""Raw CSV log files, held as a table of physical lines.

A file is the concatenation of its lines' text in ``line_no`` order.  Line 1
is the header (a leading byte-order mark is dropped); fields follow RFC
4180, so a quoted field may hold commas, doubled quotes and line ends, and
one record can then span several physical lines.

Record boundaries are found without reading a file in one task: a line
continues a record exactly when the number of quote characters in the
file before it is odd.  That count, and the record ordinal, are running
totals over the file's lines, computed with balanced range blocks
(:func:`logsift.operators.ordering.running_totals`).  Only lines of
multi-line records are grouped, and each group is one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.operators.ordering import running_totals

#: Log columns a CSV file may carry, in output order.
LOG_COLUMNS = ("timestamp", "user", "event", "status", "ip", "message")

#: Field texts read as missing, besides the empty field (the standard CSV
#: missing-value tokens).
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# One field and the delimiter after it.  A trailing empty match may add an
# empty field past the last one; fields are picked by header position, so
# it is never read.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*)(?:,|$)'


# A quote opens a quoted field only where the field starts; anywhere else in an unquoted field it is plain text.
_QUOTED = r'(?:[^"]++|"")*+'
_LEFT_OPEN = rf'(?:(?:"{_QUOTED}"[^,]*+|(?!")[^,]*+),)*+"{_QUOTED}\z'


def _ends_inside(text: Column, begins_inside: bool) -> Column:
    """Whether a line ends inside a quoted field, given whether it begins inside one."""
    pattern = rf'^{_QUOTED}(?:\z|"[^,]*+,{_LEFT_OPEN})' if begins_inside else f"^{_LEFT_OPEN}"
    return F.when(F.contains(text, F.lit('"')), text.rlike(pattern)).otherwise(F.lit(begins_inside))


def _strip_line_end(text: Column) -> Column:
    """Record text without CR before LF and without its final line end."""
    return F.regexp_replace(F.regexp_replace(text, "\r\n", "\n"), "\n$", "")


#: Lines per block of a file's running totals; line numbers are dense, so a
#: block never holds more than this many lines.
LINES_PER_BLOCK = 1 << 16


def _line_block() -> Column:
    return F.floor(F.col("line_no") / F.lit(LINES_PER_BLOCK))


def records(lines: DataFrame) -> DataFrame:
    """One row per CSV record (header included): ``file_name, ordinal, text``.

    ``ordinal`` counts records from 1 within the file; line 1 is the header,
    even if blank, and later blank lines outside quotes are not records.
    """
    text = F.when(F.col("line_no") == 1, F.regexp_replace("text", "^﻿", "")).otherwise(F.col("text"))
    both = lines.select("file_name", "line_no", text.alias("text")).select(
        "*", _ends_inside(F.col("text"), False).alias("_out"), _ends_inside(F.col("text"), True).alias("_in"))
    # Some lines settle the state, whatever it was; of the others, some turn it over.  A line's state is that of the
    # last settling line before it, turned over as often as lines in between do.
    base = both.select("file_name", "line_no", "text", "_out", "_in",
                       (F.col("_out") == F.col("_in")).cast("int").alias("_set"),
                       (F.col("_out") & ~F.col("_in")).cast("int").alias("_turn"))
    summed = running_totals(base, ["file_name"], ["line_no"], ["_set", "_turn"], bucket=_line_block())
    settled = summed.where("_set = 1").select("file_name", F.col("cum__set").alias("_last"), F.col("_out").alias("_state"),
                                              F.col("cum__turn").alias("_since"))
    states = (summed.withColumn("_last", F.col("cum__set") - F.col("_set"))
              .join(settled, ["file_name", "_last"], "left"))
    turned = F.pmod(F.col("cum__turn") - F.col("_turn") - F.coalesce("_since", F.lit(0)), F.lit(2)) == 1
    with_q = (states.withColumn("_before", F.coalesce("_state", F.lit(False)) != turned)
              .withColumn("_after", F.when(F.col("_before"), F.col("_in")).otherwise(F.col("_out")))
              .select("file_name", "line_no", "text", "_before", "_after"))
    inside_before, inside_after = F.col("_before"), F.col("_after")
    blank = F.regexp_replace("text", "[\r\n]", "") == ""
    marked = (with_q
              .where(inside_before | ~blank | (F.col("line_no") == 1))
              .withColumn("_start", F.when(inside_before, F.lit(0)).otherwise(F.lit(1)))
              .withColumn("_multi", inside_before | inside_after))
    numbered = running_totals(marked, ["file_name"], ["line_no"], ["_start"],
                              bucket=_line_block()).withColumnRenamed(
        "cum__start", "ordinal")
    single = numbered.where(~F.col("_multi")).select("file_name", "ordinal", "text")
    multi = (numbered.where(F.col("_multi"))
             .groupBy("file_name", "ordinal")
             .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"))
             .select("file_name", "ordinal",
                     F.array_join(F.transform("_parts", lambda p: p["text"]), "").alias("text")))
    return single.unionByName(multi).withColumn("ordinal", F.col("ordinal").cast("long"))


def split_fields(record_text: Column) -> Column:
    """The record's fields as text: quotes removed, doubled quotes undone, untrimmed."""
    raw = F.regexp_extract_all(_strip_line_end(record_text), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        return F.when(quoted, F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
                      ).otherwise(f)

    return F.transform(raw, unquote)


def headers(lines: DataFrame) -> DataFrame:
    """``file_name, columns``: the header names of line 1."""
    first = lines.where(F.col("line_no") == 1)
    text = _strip_line_end(F.regexp_replace("text", "^﻿", ""))
    fields = split_fields(text)
    # The fields of a text that does not end with a comma are followed by an empty one.
    quoted = F.when(text.endswith(","), fields).otherwise(F.slice(fields, F.lit(1), F.size(fields) - 1))
    return first.select("file_name", F.when(F.contains(text, F.lit('"')), quoted).otherwise(F.split(text, ",")).alias("columns"))


def _field_of(fields: Column, columns: Column, name: str) -> Column:
    pos = F.array_position(columns, name)
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


#: Header tables up to this many files are broadcast to the records; beyond
#: it the join is left to the planner (adaptive execution splits a skewed file).
BROADCAST_HEADER_FILES = 200_000


def attach_headers(recs: DataFrame, heads: DataFrame) -> DataFrame:
    """Join records to their file's header without shuffling the records by file.

    One file may hold a large share of all records, so the header table (one
    row per file) is broadcast when a count shows it is small enough.
    """
    small = heads.count() <= BROADCAST_HEADER_FILES
    return recs.join(F.broadcast(heads) if small else heads, "file_name", "inner")


def _with_fields(lines: DataFrame) -> DataFrame:
    """Data records with their file's header names (``columns``) and the raw text of their fields (``_fields``)."""
    recs = records(lines).where(F.col("ordinal") > 1)
    return attach_headers(recs, headers(lines)).select(
        "file_name", (F.col("ordinal") - 1).alias("record_no"), "columns", split_fields(F.col("text")).alias("_fields"))


def raw_records(lines: DataFrame) -> DataFrame:
    """Data records with the six log columns as raw text (no missing-value tokens)."""
    return _with_fields(lines).select("file_name", "record_no", *log_columns("_fields"))


def log_columns(fields: str) -> list[Column]:
    """The six log columns of records with ``columns`` and an array of fields in that order; null where the file lacks one."""
    return [_field_of(F.col(fields), F.col("columns"), c).alias(c) for c in LOG_COLUMNS]


def to_missing(value: Column) -> Column:
    """Null for the empty field and the standard missing-value tokens."""
    return F.when((value == "") | value.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(value)


def csv_scan(lines: DataFrame) -> DataFrame:
    """Typed rows of every data record: file_name, record_no and the six log columns.

    Missing-value tokens become null; columns a file lacks are null.
    """
    return raw_records(lines).select("file_name", "record_no", *[to_missing(F.col(c)).alias(c) for c in LOG_COLUMNS])


def scan_all_columns(lines: DataFrame) -> DataFrame:
    """Every data record with all columns of its file: file_name, record_no, ``columns`` (names) and ``values``.

    Missing-value tokens and fields that a record lacks are null.
    """
    values = F.transform("columns", lambda _, k: to_missing(F.try_element_at(F.col("_fields"), k + 1)))
    return _with_fields(lines).select("file_name", "record_no", "columns", values.alias("values"))


def event_scan(lines: DataFrame) -> DataFrame:
    """The event field of every data record as plain text; empty or absent is ''."""
    raw = raw_records(lines)
    return raw.select("file_name", "record_no", F.coalesce(F.col("event"), F.lit("")).alias("event"))


def file_column_check(lines: DataFrame, required=("timestamp", "event", "user", "ip")) -> DataFrame:
    """Per file: header names, required names missing (sorted), ok flag, data records."""
    heads = headers(lines)
    req = F.array(*[F.lit(c) for c in sorted(required)])
    counts = (records(lines).where(F.col("ordinal") > 1).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("data_records")))
    return (heads.withColumn("missing", F.array_sort(F.array_except(req, F.col("columns"))))
            .withColumn("ok", F.size("missing") == 0)
            .join(counts, "file_name", "left")
            .select("file_name", "columns", "missing", "ok",
                    F.coalesce("data_records", F.lit(0)).cast("long").alias("data_records")))


def _csv_quote(value: Column) -> Column:
    """A field as CSV text, quoted only when it holds a comma, quote or line end."""
    return (F.when(value.isNull(), F.lit(""))
             .when(value.rlike('[",\r\n]'),
                   F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')))
             .otherwise(value))


def write_log_files(rows: DataFrame, file_headers: DataFrame, out_dir: str) -> None:
    """Write one CSV per file of ``file_headers``, each with its own header and all of its columns.

    ``rows`` holds ``file_name, record_no, values`` of these files, values in header order;
    ``file_headers`` holds ``file_name, columns``.  Records are written in
    ``record_no`` order under ``out_dir/file_name=<escaped name>/``; a file
    without records still gets its header.  Each output file is written by
    one task, as a single file must be.
    """
    def as_line(fields: str) -> Column:
        return F.array_join(F.transform(fields, _csv_quote), ",").alias("value")

    body = rows.select("file_name", F.col("record_no").cast("long").alias("_order"), as_line("values"))
    head = file_headers.select("file_name", F.lit(0).cast("long").alias("_order"), as_line("columns"))
    (head.unionByName(body)
     .repartition("file_name")
     .sortWithinPartitions("file_name", "_order")
     .drop("_order")
     .write.mode("overwrite").partitionBy("file_name").text(out_dir))
