"""Tests for CSV record splitting and type casting. All malformed input is synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from tests.awkward_data import generate_edge_case_sales
from tests.support import (
    build_csv_record,
    build_csv_content,
    to_numbered_lines,
    csv_record,
    get_executed_plan,
    collect_row_counts,
    table,
    write_files,
)
from tillstar.schemas import CSV_LINES
from tillstar.session import session_settings
from tillstar.sources.csv_files import CsvFiles, CsvLines, CsvOptions
from tillstar.sources.csv_records import select_valid_rows, select_quarantined_rows
from tillstar.sources.scratch import ScratchDir

# (column name, raw CSV field, expected parsed value)
GOOD_VALUES = [
    ("id", "9223372036854775807", 2**63 - 1),
    ("customer_age", '" +12 "', 12),
    ("product_price", "1.005", "1.01"),
    ("product_price", "-1.005", "-1.01"),
    ("product_price", "99999999.994", "99999999.99"),
    ("product_rating", "4.45", "4.5"),
    ("sale_date", "2/29/2024", "2024-02-29"),
    ("sale_date", "05/04/2021", "2021-05-04"),
    ("store_name", "", None),
    ("store_name", '""', ""),
    ("store_name", '""""', '"'),
    ("store_name", " NULL ", " NULL "),
    ("store_name", "\\N", "\\N"),
    ("store_name", '"ends in \\"', "ends in \\"),
    ("store_name", '"a ""b"",\r\n\nc"', 'a "b",\r\n\nc'),
    ("store_state", "\U0001f43e" * 50, "\U0001f43e" * 50),
    ("product_description", '"' + '"",\n' * 30_000 + '"', '",\n' * 30_000),
]
BAD_VALUES = [
    ("id", "9223372036854775808"),
    ("id", '""'),
    ("customer_age", "1.5"),
    ("customer_age", "3000000000"),
    ("product_price", "99999999.995"),
    ("product_price", '"12,50"'),
    ("product_price", "NaN"),
    ("product_price", "1e999999999"),
    ("product_price", "1e-999999999"),
    ("product_rating", "100"),
    ("sale_date", "2/29/2023"),
    ("sale_date", "31/1/2024"),
    ("sale_date", "1/1/0000"),
    ("sale_date", "1/1/+999999999"),
    ("sale_date", "1/1/-999999"),
    ("sale_date", "1/1/2024 and more"),
    ("sale_date", "2024-01-31"),
    ("store_state", "s" * 50 + " "),
]


def make_csv_source(spark, files, **options):
    return CsvLines(
        table(spark, to_numbered_lines(files)[::-1], CSV_LINES), CsvOptions(**options)
    )


def parse_records(source):
    return source.records(ScratchDir(source.spark, "test"))


def scan_records(content: str) -> list[tuple[int, str]]:
    """Split CSV content into (start line, record text) pairs, one character at a time."""
    records = []
    text = ""
    in_quotes = False
    line_no = 1
    start_line = 1
    for char in content:
        in_quotes ^= char == '"'
        line_no += char == "\n"
        if char == "\n" and not in_quotes:
            records.append((start_line, text))
            text, start_line = "", line_no
        else:
            text += char
    return records + [(start_line, text[:-1])] * in_quotes


def test_parses_valid_values(spark):
    content = build_csv_content(
        *(build_csv_record(**{name: text}) for name, text, _ in GOOD_VALUES)
    )
    records = (
        parse_records(make_csv_source(spark, {"MOCK_DATA.csv": content}))
        .orderBy("line_no")
        .collect()
    )
    for (name, text, expected), record in zip(GOOD_VALUES, records[1:], strict=True):
        assert (record.status, str(record[name])) == ("loaded", str(expected)), text


def test_quoted_and_unquoted_text_round_trips(spark):
    rng = random.Random(4)
    columns = (
        "customer_first_name",
        "customer_last_name",
        "supplier_city",
        "supplier_country",
    )
    alphabet = "a\", \n\r\t\\'#\x00\ufeff\uffff\u2028"
    rows = [
        {name: "".join(rng.choices(alphabet, k=rng.randrange(4))) for name in columns}
        for _ in range(3_000)
    ]
    records_df = parse_records(
        make_csv_source(
            spark, {"MOCK_DATA.csv": build_csv_content(*map(csv_record, rows))}
        )
    )
    assert collect_row_counts(select_valid_rows(records_df)) == collect_row_counts(
        table(spark, rows)
    )


def test_field_count_mismatch_rejects_only_the_affected_record(spark):
    field_counts = [1, 49, 50, 51, 52, 20_480, 20_481, 100_000]
    content = build_csv_content(*("," * (count - 1) for count in field_counts))
    records = (
        parse_records(make_csv_source(spark, {"MOCK_DATA.csv": content}))
        .orderBy("line_no")
        .collect()
    )
    assert [(record.status, record.record_text) for record in records[1:]] == [
        ("loaded", None) if count == 50 else ("field_count", "," * (count - 1))
        for count in field_counts
    ]


def test_invalid_values_are_quarantined_with_column_name(spark):
    raw_records = [
        build_csv_record(**{name: text}, supplier_city="c" * 101)
        for name, text in BAD_VALUES
    ]
    records_df = parse_records(
        make_csv_source(spark, {"MOCK_DATA.csv": build_csv_content(*raw_records)})
    )
    assert collect_row_counts(select_quarantined_rows(records_df)) == Counter(
        ("MOCK_DATA.csv", line_no, "bad_value", name, text, 0)
        for line_no, ((name, _), text) in enumerate(zip(BAD_VALUES, raw_records), 2)
    )


@pytest.mark.parametrize("lines_per_block", [1, 3, 1000])
def test_record_splitting_is_independent_of_block_boundaries(
    spark, like_a_cluster, lines_per_block
):
    rng = random.Random(lines_per_block)
    files = {
        f"MOCK_DATA{file_index}.csv": "".join(
            rng.choices('aa,"\n\n\n', k=rng.randrange(80))
        )
        + "\n"
        for file_index in range(60)
    }
    source = make_csv_source(
        spark, files, lines_per_block=lines_per_block, part_bytes=12
    )
    records_by_file = {name: [] for name in files}
    for record in (
        source.cut(ScratchDir(spark, "test")).orderBy("line_no", "part").collect()
    ):
        records = records_by_file[record.file_name]
        assert (record.status == "header") == (record.line_no == 1)
        if record.part:
            assert record.line_no == records[-1][0]
            records[-1] = (records[-1][0], f"{records[-1][1]}\n{record.record_text}")
        else:
            records.append((record.line_no, record.record_text))
    assert records_by_file == {
        name: scan_records(content) for name, content in files.items()
    }


def test_parsed_values_are_independent_of_record_length(spark):
    malformed_fields = {
        "customer_first_name": '"a" ',
        "customer_last_name": 'a""b',
        "store_name": "\uffff",
    }
    raw_records = [
        build_csv_record(
            **malformed_fields,
            product_description="d" * length,
            supplier_country="Peru",
        )
        for length in (1, 21_000)
    ]
    valid_df = select_valid_rows(
        parse_records(
            make_csv_source(spark, {"MOCK_DATA.csv": build_csv_content(*raw_records)})
        )
    )
    row_counts = collect_row_counts(
        valid_df.select(*malformed_fields, "supplier_country")
    )
    assert row_counts == {("a ", "ab", "\uffff", "Peru"): 2}


@pytest.mark.parametrize("part_bytes", [10**6, 100])
def test_quarantined_rows_match_across_read_strategies(spark, tmp_path, part_bytes):
    too_few_fields = 'a,"' + "one, line\r\n" * 60 + 'more",b'
    value_too_long = build_csv_record(store_state='"' + "line\n" * 60 + '"')
    unclosed_quote = '"never' + "\nclosed" * 80
    files = {
        "MOCK_DATA.csv": build_csv_content(
            f"{too_few_fields}\r",
            build_csv_record(),
            value_too_long,
            "short\r",
            unclosed_quote,
        )
    }
    input_dir = write_files(tmp_path, files)
    block_options = {"whole_file_bytes": 0, "lines_per_block": 7}
    sources = [
        CsvFiles(spark, input_dir, CsvOptions(part_bytes=part_bytes)),
        CsvFiles(spark, input_dir, CsvOptions(part_bytes=part_bytes, **block_options)),
        make_csv_source(spark, files, part_bytes=part_bytes),
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows, *other_results = (
            sorted(select_quarantined_rows(parse_records(source)).collect())
            for source in sources
        )
    assert other_results == [rows, rows]

    parts_by_record = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.part):
        parts_by_record[row.line_no, row.status].append(row.record_text)
        assert row.status == "bad_value" or len(row.record_text) < part_bytes + 12
    assert {key: "\n".join(parts) for key, parts in parts_by_record.items()} == {
        (2, "field_count"): too_few_fields,
        (64, "bad_value"): value_too_long,
        (125, "field_count"): "short",
        (126, "open_quote"): unclosed_quote,
    }


def test_supports_offset_and_non_contiguous_line_numbers(spark):
    lines = to_numbered_lines(
        {
            "MOCK_DATA.csv": build_csv_content(
                build_csv_record(store_name='"a\nb"'), build_csv_record()
            )
        }
    )
    renumbered_lines = [line | {"line_no": 10 * line["line_no"] - 25} for line in lines]
    options = CsvOptions(lines_per_block=4, whole_file_bytes=0)
    records_df = parse_records(
        CsvLines(table(spark, renumbered_lines, CSV_LINES), options)
    )
    assert collect_row_counts(
        records_df.select("line_no", "status", "store_name")
    ) == Counter([(-15, "header", None), (-5, "loaded", "a\nb"), (15, "loaded", None)])


def test_large_and_small_files_round_trip(spark, tmp_path):
    large_file_rows = generate_edge_case_sales(300, seed=7)
    small_file_rows = generate_edge_case_sales(5, seed=8)
    files = {
        "MOCK_DATA (1) a+b 100%.csv": build_csv_content(
            *map(csv_record, large_file_rows)
        ),
        "MOCK_DATA [2].csv": build_csv_content(*map(csv_record, small_file_rows)),
        "notes.txt": "no sales\n",
    }
    options = CsvOptions(whole_file_bytes=5_000, lines_per_block=50)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        records_df = parse_records(
            CsvFiles(spark, write_files(tmp_path / "in {x}", files), options)
        )

    assert collect_row_counts(select_valid_rows(records_df)) == collect_row_counts(
        table(spark, large_file_rows + small_file_rows)
    )
    assert collect_row_counts(records_df.select("file_name", "line_no")) == Counter(
        (name, line_no)
        for name in list(files)[:2]
        for line_no, _ in scan_records(files[name])
    )


def test_small_files_are_split_into_records_without_a_shuffle(spark, tmp_path):
    source = CsvFiles(
        spark,
        write_files(tmp_path, {"MOCK_DATA.csv": build_csv_content(build_csv_record())}),
    )
    assert "Exchange" not in get_executed_plan(source.cut(ScratchDir(spark, "test")))


def test_supports_crlf_missing_trailing_newline_and_custom_date_format(spark, tmp_path):
    record = build_csv_record(sale_date="2021-05-14", supplier_country="Peru")
    input_dir = write_files(tmp_path, {"sales.csv": f"header\r\n{record}\r\n{record}"})
    options = CsvOptions(file_pattern="*.csv", date_format="yyyy-MM-dd")
    valid_df = select_valid_rows(parse_records(CsvFiles(spark, input_dir, options)))
    assert collect_row_counts(valid_df.select("sale_date", "supplier_country")) == {
        ("2021-05-14", "Peru"): 2
    }
