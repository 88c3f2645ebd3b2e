"""Batch files (CSV with a header, and JSON lines) stored one row per physical line.

The ``file_lines`` table holds every line of every landed file with its file
name, format, landing day and 1-based line number.  Both readers work on all
files at once: parsing is per line and built in (``from_csv`` and ``from_json``),
and a CSV file's header reaches its data lines through one join on the file name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.functions.json import AMOUNT_TEXT_REGEX, BLANK_REGEX, COUNT_TEXT_REGEX, parse_lenient
from txnflow.schema import RECORD_FIELDS, TEXT_FIELDS
from txnflow.sources.records import validate_objects
from txnflow.sources.tables import EmptyInputError

# Options for reading one CSV line the way a standard CSV reader does: comma
# separated, double-quote quoting with "" for a quote inside quotes, no trimming,
# and an empty field read as an empty string (no text means null).
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

LINE_KEYS = ["line_id", "file_name", "line_no", "landing_dt"]


def _not_blank() -> Column:
    return ~F.col("line").rlike(BLANK_REGEX)


# A quoted field, with "" standing for a quote inside it.  Quotes inside an
# unquoted field are plain text.
_QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"'


def _field_count() -> Column:
    """The number of fields in the CSV ``line``: separators outside quoted fields, plus one."""
    return F.size(F.split(F.regexp_replace("line", _QUOTED_FIELD, "$1q"), ",", -1))


def _with_cells(df: DataFrame, out: str, width: int) -> DataFrame:
    """Add ``out``: the fields of the CSV ``line`` as an array; an empty field is an empty string.

    ``width`` is the most fields to read.  Spark's CSV parser reads an unquoted empty field as null, so the line's own
    field count (separators outside quotes, plus one) tells an empty field inside
    the line from a field the line does not have.  The line is parsed once, in
    its own projection, and the array is sliced to the field count.
    """
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = df.select(
        *df.columns,
        F.from_csv(F.col("line"), schema, CSV_OPTIONS).alias("_parsed"),
        _field_count().alias("_count"),
    )
    cells = F.slice(F.array(*[F.col(f"_parsed.c{i}") for i in range(width)]), 1, F.least("_count", F.lit(width)))
    return parsed.select(*df.columns, F.transform(cells, lambda c: F.coalesce(c, F.lit(""))).alias(out))


def jsonl_values(file_lines: DataFrame) -> DataFrame:
    """Every non-blank JSON-lines line, parsed, as the variant ``_v``."""
    lines = file_lines.where((F.col("file_format") == "jsonl") & _not_blank())
    return lines.select(*LINE_KEYS, parse_lenient("line").alias("_v"))


def jsonl_checked(file_lines: DataFrame) -> DataFrame:
    """Every non-blank JSON-lines line with its rejection reason (null when accepted) and fields."""
    return validate_objects(jsonl_values(file_lines), "_v", LINE_KEYS)


def jsonl_source(file_lines: DataFrame) -> DataFrame:
    """Accepted JSON-lines records: file_name, line_no, landing_dt and the eight coerced fields."""
    return jsonl_checked(file_lines).where(F.col("reason").isNull()).select("file_name", "line_no", "landing_dt", *RECORD_FIELDS)


def required_fields_check(file_lines: DataFrame) -> DataFrame:
    """For each JSON-lines line holding an object: the required keys it lacks, sorted."""
    from txnflow.functions.json import is_object, missing_keys

    lines = file_lines.where((F.col("file_format") == "jsonl") & _not_blank())
    parsed = lines.select("line_id", parse_lenient("line").alias("_v"))
    return parsed.where(is_object(F.col("_v"))).select("line_id", missing_keys(F.col("_v")).alias("missing_keys"))


def coerce_records(file_lines: DataFrame) -> DataFrame:
    """JSON-lines objects holding all eight keys whose members all convert: line_id and the fields."""
    checked = jsonl_checked(file_lines)
    return checked.where(F.col("reason").isNull()).select("line_id", *RECORD_FIELDS)


def csv_line_counts(file_lines: DataFrame) -> DataFrame:
    """Per CSV file and landing day: the header's ``names`` and the number of non-blank lines after it, ``records``."""
    csv = file_lines.where(F.col("file_format") == "csv")
    header_lines = csv.where(F.col("line_no") == 1).select("file_name", "line")
    width = header_lines.agg(F.max(_field_count())).first()[0] or 1
    lines = csv.where((F.col("line_no") > 1) & _not_blank()).groupBy("file_name", "landing_dt").agg(F.count(F.lit(1)).alias("records"))
    headers = _with_cells(header_lines, "names", width).select("file_name", "names")
    return lines.join(headers, "file_name", "left").withColumn("names", F.coalesce("names", F.array().cast("array<string>")))


def csv_checked(file_lines: DataFrame) -> DataFrame:
    """Every non-blank CSV data line with its rejection reason (null when accepted) and fields.

    Columns are matched to the file's header by exact name (the last of repeated
    names wins); a header lacking a record field rejects all of its file's lines.
    """
    csv = file_lines.where(F.col("file_format") == "csv")
    header_lines = csv.where(F.col("line_no") == 1).select("file_name", "line")
    names = F.col("_names")
    # Per file, the 1-based position of each record field in the header (the last
    # of repeated names), or 0 when the header lacks it.  Headers are one row per
    # file, so this work is done once per file, not once per line.
    positions = [
        F.when(F.array_position(F.reverse(names), f) > 0, F.size(names) - F.array_position(F.reverse(names), f) + 1)
        .otherwise(F.lit(0))
        .cast("int")
        .alias(f"_pos_{f}")
        for f in RECORD_FIELDS
    ]
    # Fields past the widest header have no name, so no line needs more of them.
    width = header_lines.agg(F.max(_field_count())).first()[0] or 1
    headers = _with_cells(header_lines, "_names", width).select("file_name", *positions)
    data = _with_cells(csv.where((F.col("line_no") > 1) & _not_blank()).select(*LINE_KEYS, "line"), "_cells", width)
    joined = data.join(headers, "file_name", "left")
    picked = {}
    absent = []
    for f in RECORD_FIELDS:
        pos = F.coalesce(F.col(f"_pos_{f}"), F.lit(0))
        picked[f] = F.when((pos > 0) & (pos <= F.size("_cells")), F.element_at(F.col("_cells"), pos))
        absent.append(F.when(pos == 0, F.lit(f)))
    missing = F.array_sort(F.filter(F.array(*absent), lambda x: x.isNotNull()))
    amount_txt = picked["amount"]
    count_txt = picked["item_count"]
    amount = F.when(amount_txt.rlike(AMOUNT_TEXT_REGEX), amount_txt.try_cast("double"))
    count = F.when(count_txt.rlike(COUNT_TEXT_REGEX), count_txt.try_cast("int"))
    reason = F.when(F.size(missing) > 0, F.lit("missing_keys")).when(amount.isNull() | count.isNull(), F.lit("bad_type"))
    fields = [picked[f].alias(f) if f in TEXT_FIELDS else None for f in RECORD_FIELDS]
    fields[RECORD_FIELDS.index("amount")] = amount.alias("amount")
    fields[RECORD_FIELDS.index("item_count")] = count.alias("item_count")
    return joined.select(
        *LINE_KEYS,
        reason.alias("reason"),
        F.when(reason == "missing_keys", missing).alias("missing_keys"),
        *fields,
    )


def csv_source(file_lines: DataFrame) -> DataFrame:
    """Accepted CSV records: file_name, line_no, landing_dt and the eight typed fields."""
    return csv_checked(file_lines).where(F.col("reason").isNull()).select("file_name", "line_no", "landing_dt", *RECORD_FIELDS)


def file_records(file_lines: DataFrame) -> DataFrame:
    """Accepted records of both formats with their file, line, format and landing day."""
    csv = csv_source(file_lines).withColumn("file_format", F.lit("csv"))
    jsonl = jsonl_source(file_lines).withColumn("file_format", F.lit("jsonl"))
    return csv.unionByName(jsonl)


def file_union(file_lines: DataFrame, landing_dt: str) -> DataFrame:
    """One landing day's accepted CSV and JSON-lines records together, duplicates kept.

    A day without any accepted record is an error.
    """
    day = file_lines.where(F.col("landing_dt") == F.lit(landing_dt))
    rows = file_records(day).select("file_name", "line_no", "file_format", *RECORD_FIELDS)
    if rows.isEmpty():
        raise EmptyInputError(f"no accepted file records on landing day {landing_dt}")
    return rows


def file_rejects(file_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rejected file lines of both formats: source, ref (file name), position, reason, missing_keys.

    ``keep`` names further columns of the input to carry along.
    """
    parts = [csv_checked(file_lines), jsonl_checked(file_lines)]
    out = None
    for p in parts:
        r = p.where(F.col("reason").isNotNull()).select(
            F.lit("files").alias("source"),
            F.col("file_name").alias("ref"),
            F.col("line_no").cast("int").alias("position"),
            "reason",
            "missing_keys",
            *keep,
        )
        out = r if out is None else out.unionByName(r)
    return out
