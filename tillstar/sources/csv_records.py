"""Split CSV text into sales records, then cast and validate their fields.

Spark's CSV reader does not report a record's starting line or which value is invalid, and it
reads a file with quoted line breaks in a single task. This module therefore splits records and
fields itself: every quote toggles the quoted state, and a doubled quote inside quotes is a literal.

A raw record has ``file_name``, ``line_no``, ``part``, ``record_text`` and a ``status``, which is
null until the record is classified. Small files are processed whole and large files line by line,
with identical results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_join
from tillstar.schemas import RAW_SALES, MAX_TEXT_LENGTHS, Columns

# Record status values.
HEADER = "header"
LOADED = "loaded"
OPEN_QUOTE = "open_quote"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
ERROR_STATUSES = (OPEN_QUOTE, FIELD_COUNT, BAD_VALUE)

# An unmatched quote can turn a whole file into one record. Its text is then split into parts with
# ascending numbers, each carrying the record's line number and status. Joining the parts with
# newlines restores the original text. Every record has a part 0.
QUARANTINE_COLUMNS: Columns = {
    "file_name": "string",
    "line_no": "int",
    "status": "string",
    "bad_column": "string",
    "record_text": "string",
    "part": "int",
}

# Possessive quantifiers keep matching linear and avoid stack overflows.
_RECORD_PATTERN = r'(?!\z)[^\n"]*(?:"[^"]*"?[^\n"]*)*+\n?'
_FIELD_PATTERN = r'([^,"]*(?:"[^"]*"[^,"]*)*+),'
# Matches a quoted segment and also captures the next quote if the closing quote is doubled.
_QUOTED_PATTERN = r'"([^"]*)"(?=(")?)'
_NON_SEPARATOR_PATTERN = r'"[^"]*"?|[^,"]+'

_NON_STRING_COLUMNS = {
    name: dtype for name, dtype in RAW_SALES.items() if dtype != "string"
}
_RAW_FIELD_EXPRS = {
    name: f"get(fields, {index})" for index, name in enumerate(RAW_SALES)
}

# Values matching these patterns make even Spark's try_* functions run for minutes or fail the job.
_OVERSIZED_EXPONENT_PATTERN = r"[eE][+-]?.{5}"
_OVERSIZED_YEAR_PATTERN = r"\B[+-]\d{6}"


def split_files_into_records(files_df: DataFrame) -> DataFrame:
    """Split files (``file_name``, ``line_nos``, newline-terminated ``text``) into raw records."""
    record_texts = F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0).alias(
        "texts"
    )
    newline_count = _count_occurrences("text", r"'\n'")
    line_in_record = f"flatten(transform(texts, text -> sequence(1, {newline_count})))"
    start_lines = f"array_compact(zip_with(line_nos, {line_in_record}, (n, i) -> IF(i = 1, n, NULL)))"
    records = files_df.select("file_name", "line_nos", record_texts).selectExpr(
        "file_name",
        f"""posexplode(zip_with({start_lines}, texts, (n, text) -> struct(n AS line_no, text AS text)))
            AS (index, record)""",
    )
    return records.selectExpr(
        "file_name",
        "record.line_no",
        "0 AS part",
        r"left(record.text, length(record.text) - IF(endswith(record.text, '\r\n'), 2, 1))"
        " AS record_text",
        f"""CASE WHEN index = 0 THEN '{HEADER}'
                 WHEN {_has_odd_quotes("record.text")} THEN '{OPEN_QUOTE}' END AS status""",
    )


def group_lines_into_records(
    lines: DataFrame, lines_per_block: int, part_bytes: int
) -> DataFrame:
    """Group numbered lines into raw records in parallel, for any file size or input order.

    Lines are only ever collected per record. Records that will not be parsed are identified first
    and collected in parts, each containing the lines that start in one ``part_bytes`` range.
    """
    assigned_df = _assign_lines_to_records(lines, lines_per_block)
    single_line_records = assigned_df.where(
        "NOT (starts_inside OR switches)"
    ).selectExpr(
        "file_name",
        "line_no",
        "0 AS part",
        f"{_strip_carriage_return('line_text')} AS record_text",
        f"IF(offset = 0, '{HEADER}', NULL) AS status",
    )

    multiline_df = assigned_df.where("starts_inside OR switches")
    record_keys = ["file_name", "record"]
    requoted_line = F.expr("IF(starts_inside, concat('\"', line_text), line_text)")
    separator_count = F.sum(
        F.length(F.regexp_replace(requoted_line, _NON_SEPARATOR_PATTERN, ""))
    )
    status = (
        F.when(F.min("offset") == 0, HEADER)
        .when(F.count_if("switches") == 1, OPEN_QUOTE)
        .when(separator_count != len(RAW_SALES) - 1, FIELD_COUNT)
    )
    record_metadata = multiline_df.groupBy(record_keys).agg(
        status.alias("status"),
        F.min("offset").alias("start"),
        F.max("offset").alias("last"),
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    text_expr = (
        f"IF(offset < last, text, {_strip_carriage_return('text')}) AS record_text"
    )
    multiline_records = (
        skew_join(
            multiline_df,
            record_metadata.where("status IS NOT NULL"),
            record_keys,
            "left",
        )
        .withColumn(
            "part", F.expr(f"int(ifnull((offset - start) DIV {part_bytes}, 0))")
        )
        .groupBy(*record_keys, "part", "status", "last")
        .agg(
            F.array_join(sorted_lines, "\n").alias("text"),
            F.max("offset").alias("offset"),
        )
        .selectExpr("file_name", "record AS line_no", "part", text_expr, "status")
    )
    return single_line_records.unionByName(multiline_records)


def parse_records(records: DataFrame, date_format: str) -> DataFrame:
    """Add the typed sales columns, the final ``status`` and ``bad_column`` for invalid values.

    An unquoted empty field is null and a quoted one is an empty string. ``record_text`` is kept
    only for records that are not loaded. Materialize the result before filtering it: predicate
    pushdown into these expressions would reparse each record for every column.
    """
    terminated_text = F.when(
        F.col("status").isNull(), F.concat("record_text", F.lit(","))
    )
    raw_fields = F.regexp_extract_all(terminated_text, F.lit(_FIELD_PATTERN), 1)
    fields_df = records.withColumn("fields", F.transform(raw_fields, _unquote))
    typed_df = fields_df.withColumn("date_format", F.lit(date_format)).selectExpr(
        "*", *(f"{_cast_field(name)} AS {name}" for name in _NON_STRING_COLUMNS)
    )
    is_malformed = F.array_size("fields") != len(RAW_SALES)
    validated_df = typed_df.withColumn(
        "bad_column", F.when(~is_malformed, _first_invalid_column())
    )
    status = F.coalesce(
        "status",
        F.when(is_malformed, FIELD_COUNT)
        .when(F.isnull("bad_column"), LOADED)
        .otherwise(BAD_VALUE),
    )
    classified_df = validated_df.withColumns(
        {
            "status": status,
            "record_text": F.when(status != LOADED, F.col("record_text")),
        }
    )
    value_exprs = (
        name if name in _NON_STRING_COLUMNS else f"{_RAW_FIELD_EXPRS[name]} AS {name}"
        for name in RAW_SALES
    )
    return classified_df.selectExpr(*QUARANTINE_COLUMNS, *value_exprs)


def select_valid_rows(records: DataFrame) -> DataFrame:
    """Return the valid parsed records with the raw sales schema."""
    return records.where(F.col("status") == LOADED).selectExpr(*RAW_SALES)


def select_quarantined_rows(records: DataFrame) -> DataFrame:
    """Return the invalid parsed records with their location, error status and original text."""
    return records.where(F.col("status").isin(*ERROR_STATUSES)).select(
        *QUARANTINE_COLUMNS
    )


def _assign_lines_to_records(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Add each line's byte ``offset``, whether it ``starts_inside`` quotes, and its ``record``.

    Only a line with an odd number of quotes ``switches`` the quoted state, so a continuation line
    belongs to the record that started on the last such line. All three columns come from running
    aggregates, computed within each block and combined with those of the preceding blocks.
    """
    lines = lines.selectExpr(
        "*",
        f"floor(line_no / {lines_per_block}) AS block",
        f"{_has_odd_quotes('line_text')} AS switches",
    )
    agg_specs = {
        "bytes": (F.sum, F.octet_length("line_text") + 1),
        "turns": (F.sum, F.col("switches").cast("int")),
        "opened": (F.max, F.when(F.col("switches"), F.col("line_no"))),
    }
    frame = (Window.unboundedPreceding, -1)
    file_window = Window.partitionBy("file_name").orderBy("block").rowsBetween(*frame)
    block_window = (
        Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(*frame)
    )
    prior_block_stats = lines.groupBy("file_name", "block").agg(
        *(
            agg(agg(expr)).over(file_window).alias(name)
            for name, (agg, expr) in agg_specs.items()
        )
    )
    cumulative_df = lines.join(prior_block_stats, ["file_name", "block"]).withColumns(
        {
            f"own_{name}": agg(expr).over(block_window)
            for name, (agg, expr) in agg_specs.items()
        }
    )
    return cumulative_df.selectExpr(
        *lines.columns,
        "zeroifnull(bytes) + zeroifnull(own_bytes) AS offset",
        "(zeroifnull(turns) + zeroifnull(own_turns)) % 2 = 1 AS starts_inside",
        "IF(starts_inside, coalesce(own_opened, opened), line_no) AS record",
    )


def _strip_carriage_return(expr: str) -> str:
    return rf"IF(endswith({expr}, '\r'), left({expr}, length({expr}) - 1), {expr})"


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, _QUOTED_PATTERN, "$1$2")
    return F.when(field.contains('"'), unquoted).when(field != "", field)


def _cast_field(name: str) -> str:
    """Build SQL that casts a numeric or date field to its column type, or to null if invalid."""
    expr = _RAW_FIELD_EXPRS[name]
    dtype = RAW_SALES[name]
    if dtype == "date":
        return f"try_to_date(IF({expr} RLIKE r'{_OVERSIZED_YEAR_PATTERN}', NULL, trim({expr})), date_format)"
    if dtype.startswith("decimal"):
        expr = f"IF({expr} RLIKE r'{_OVERSIZED_EXPONENT_PATTERN}', NULL, {expr})"
    return f"try_cast({expr} AS {dtype})"


def _first_invalid_column() -> Column:
    """Return the name of the first column that fails its cast, date range or length check."""
    checks = {
        name: f"length({_RAW_FIELD_EXPRS[name]}) > {limit}"
        for name, limit in MAX_TEXT_LENGTHS.items()
    }
    for name, dtype in _NON_STRING_COLUMNS.items():
        checks[name] = f"{name} IS NULL AND {_RAW_FIELD_EXPRS[name]} IS NOT NULL"
        if dtype == "date":
            checks[name] += f" OR year({name}) NOT BETWEEN 1 AND 9999"
    cases = " ".join(
        f"WHEN {checks[name]} THEN '{name}'" for name in RAW_SALES if name in checks
    )
    return F.expr(f"CASE {cases} END")


def _count_occurrences(expr: str, char_literal: str) -> str:
    return f"(octet_length({expr}) - octet_length(replace({expr}, {char_literal})))"


def _has_odd_quotes(expr: str) -> str:
    return _count_occurrences(expr, "'\"'") + " % 2 = 1"
