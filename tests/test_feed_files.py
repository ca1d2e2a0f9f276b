"""Tests for the CSV and JSON Lines readers. All records are synthetic, and many are intentionally malformed."""

import csv
import io
import json
import random
import re
from decimal import Decimal
from itertools import product

from pyspark.sql.functions import col

from orderloom.functions.money import parse_money
from orderloom.functions.text import MISSING_MARKERS
from orderloom.operators.dedup import keep_first
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from orderloom.sources.archive import RESTORED_LAYOUT, restore_files
from orderloom.sources.csv_feed import read_csv
from orderloom.sources.json_feed import parse_jsonl, read_jsonl
from orderloom.sources.lines import FileLayout, read_lines
from tests.support import (
    mutate_lines,
    create_df,
    physical_plan,
    settings,
    collect_tuples,
    values,
)

CUSTOMER_HEADER = ",".join(CUSTOMERS.columns)
ITEM_HEADER = ",".join(ORDER_ITEMS.columns)
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "700"}


def write(path, *lines):
    path.write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    return str(path)


def collect_in_source_order(df, *columns):
    return collect_tuples(df.orderBy("src_pos").select(*columns))


def random_items(alphabet, count=300):
    rng = random.Random(1)

    def random_text():
        return "".join(rng.choices(alphabet, k=rng.randint(0, 5))) or None

    return [
        (n, -n, random_text(), rng.randint(-5, 5), random_text(), random_text())
        for n in range(count)
    ]


def as_csv(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def test_csv_round_trip(spark, tmp_path):
    rows = random_items('ab "",\\\'#\t🌿')
    path = write(
        tmp_path / "items.csv",
        ITEM_HEADER,
        as_csv(rows[:150]),
        as_csv(rows[150:], quoting=csv.QUOTE_ALL),
    )
    with settings(spark, SMALL_SPLITS_CONF):
        assert (
            collect_in_source_order(
                read_csv(spark, path, ORDER_ITEMS), *ORDER_ITEMS.columns
            )
            == rows
        )


def test_quoted_line_breaks_are_preserved_across_file_splits(spark, tmp_path):
    rows = random_items('ab",\n\n')
    path = write(tmp_path / "items.csv", ITEM_HEADER, as_csv(rows))
    with settings(spark, SMALL_SPLITS_CONF):
        df = read_csv(spark, path, ORDER_ITEMS, FileLayout(quoted_line_breaks=True))
        assert collect_in_source_order(df, *ORDER_ITEMS.columns) == rows


def test_malformed_csv_lines_have_null_fields(spark, tmp_path):
    malformed = [
        "1,1,A,1,1",
        "1,1,A,1,1,x,",
        '1,1,"A,1,1,x',
        '1,1,"A"B,1,1,x',
        '1,1,A"B,1,1,x',
        '1,1, "A",1,1,x',
        " ",
    ]
    malformed += [
        f"{number},1,A,1,1,x"
        for number in ("+1", " 1", "1.0", "1e3", "9223372036854775808", "-")
    ]
    malformed += ["1,1,A,2147483648,1,x", ITEM_HEADER]
    df = read_csv(
        spark, write(tmp_path / "items.csv", ITEM_HEADER, *malformed), ORDER_ITEMS
    )
    assert collect_in_source_order(df, *ORDER_ITEMS.columns, "problem") == [
        (*[None] * 6, "broken line")
    ] * len(malformed)


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    path = write(
        tmp_path / "items.csv", ITEM_HEADER, '1,1,"' + 'a"",' * 100_000 + '",1,1,x'
    )
    assert values(read_csv(spark, path, ORDER_ITEMS), "sku") == ['a",' * 100_000]


def test_headers_are_resolved_per_file(spark, tmp_path):
    write(
        tmp_path / "a.csv",
        "",
        CUSTOMER_HEADER,
        "1,,,,,NA",
        "2,,,,,False",
        "3,,,,,yes",
        "4,,,,",
    )
    write(
        tmp_path / "b.csv",
        CUSTOMER_HEADER.removesuffix(",is_active"),
        "5,,,,",
        "6,,,,,true",
    )
    write(tmp_path / "c.csv", CUSTOMER_HEADER.upper(), "7,,,,,true")
    assert collect_in_source_order(
        read_csv(spark, str(tmp_path), CUSTOMERS), "customer_id", "is_active", "problem"
    ) == [
        (1, None, None),
        (2, False, None),
        (None, None, "broken line"),
        (None, None, "broken line"),
        (5, True, None),
        (None, None, "broken line"),
        (None, None, "wrong header"),
    ]


def test_headers_are_detected_when_file_splits_change_between_scans(spark, tmp_path):
    for index, header in enumerate([ITEM_HEADER, ITEM_HEADER, "wrong"]):
        write(
            tmp_path / f"{index}.csv",
            header,
            *["1,1,A,1,1,x"] * (100 + index),
            *[header] * index,
        )
    df = read_csv(spark, str(tmp_path), ORDER_ITEMS)
    with settings(spark, SMALL_SPLITS_CONF):
        assert dict(collect_tuples(df.groupBy("problem").count())) == {
            None: 201,
            "broken line": 1,
            "wrong header": 104,
        }


def test_deduplication_keeps_first_record_across_splits_and_files(spark, tmp_path):
    write(
        tmp_path / "1.csv",
        CUSTOMER_HEADER,
        *(f"{900 - n},u{n % 50}@example.com,,,,true" for n in range(120)),
    )
    write(
        tmp_path / "2.csv",
        CUSTOMER_HEADER,
        *(f"{500 - n},u{n % 60}@example.com,,,,true" for n in range(400)),
    )
    with settings(spark, SMALL_SPLITS_CONF):
        deduplicated_df = keep_first(
            read_csv(spark, f"{tmp_path}/*.csv", CUSTOMERS), ["email"]
        )
        assert sorted(values(deduplicated_df, "customer_id")) == [
            *range(441, 451),
            *range(851, 901),
        ]


def test_json_fields_are_matched_by_exact_name(spark, tmp_path):
    path = write(
        tmp_path / "orders.jsonl",
        ' { "currency" : "\\u20ac", "order_id": -9223372036854775808, "till": {"status": 4, "a": [1]} } ',
        "",
        '{"order_id": "first", "order_id": 2, "status": "NA", "Status": 1, "order_ts": "", "_end": 5}',
        '{"order_id": 3, "order_id": null}',
    )
    assert collect_in_source_order(
        read_jsonl(spark, path, ORDERS), *ORDERS.columns, "problem"
    ) == [
        (-(2**63), None, None, None, None, "€", None),
        (2, None, "", "NA", None, None, None),
        (None,) * 7,
    ]


def test_json_amounts_preserve_decimal_precision(spark, tmp_path):
    amounts = {
        "1.005": "1.01",
        "1005e-3": "1.01",
        "1.004" + "9" * 50: "1.00",
        "7": "7.00",
        '" 2.5 "': "2.50",
    }
    amounts |= {
        "1e-999999999": "0.00",
        "1e999999999": None,
        "1e10": None,
        '"free"': None,
        "null": None,
    }
    path = write(
        tmp_path / "orders.jsonl",
        *(f'{{"total_amount": {amount}}}' for amount in amounts),
    )
    assert collect_in_source_order(
        read_jsonl(spark, path, ORDERS), parse_money(col("total_amount")), "problem"
    ) == [(amount and Decimal(amount), None) for amount in amounts.values()]


def test_malformed_json_lines_have_null_fields(spark, tmp_path):
    valid = '{"order_id": 1}'
    malformed = [
        " ",
        "null",
        "5",
        '""',
        f"[{valid}]",
        valid[:-1],
        "{'order_id': 1}",
        "{order_id: 1}",
        '{"order_id": 1,}',
    ]
    malformed += [
        valid + suffix
        for suffix in (" x", valid, f",{valid}", "]", ",", ",{}]", " // note")
    ]
    malformed += [
        f'{{"order_id": {token}}}'
        for token in ('"1"', '""', "1.0", "1e2", "01", "true", "9223372036854775808")
    ]
    malformed += [
        f'{{"status": {token}}}' for token in ("5", "false", "[]", "{}", '"a\tb"')
    ]
    malformed += [
        '{"order_ts": 20240101}',
        '{"total_amount": true}',
        '{"total_amount": NaN}',
        '{"other": Infinity}',
    ]
    df = read_jsonl(spark, write(tmp_path / "orders.jsonl", *malformed), ORDERS)
    assert collect_in_source_order(df, "line_text", *ORDERS.columns, "problem") == [
        (line, *[None] * 6, "broken line") for line in malformed
    ]


def test_fuzzed_csv_is_accepted_only_if_it_round_trips(spark, tmp_path):
    def parse_expected(line):
        fields = next(csv.reader([line]))
        quoting_variants = [
            ['"' + f.replace('"', '""') + '"', *([] if set(f) & set('",') else [f])]
            for f in fields
        ]
        if len(fields) != 6 or line not in map(",".join, product(*quoting_variants)):
            return None
        fields = [None if field in MISSING_MARKERS else field for field in fields]
        if all(
            fields[index] is None or re.fullmatch("-?[0-9]+", fields[index])
            for index in (0, 1, 3)
        ):
            return tuple(
                int(field) if field and index in (0, 1, 3) else field
                for index, field in enumerate(fields)
            )

    lines = list(
        mutate_lines(
            ["12,3,A-1,-4,5.5,Tea", '"12",,"A,""1""",NA,"",x'],
            ["", *'"",, \\-0\t\0', '""'],
            4000,
        )
    )
    df = read_csv(
        spark, write(tmp_path / "items.csv", ITEM_HEADER, *lines), ORDER_ITEMS
    )
    actual = [
        None if problem else tuple(row)
        for *row, problem in collect_in_source_order(
            df, *ORDER_ITEMS.columns, "problem"
        )
    ]
    assert {
        line: record
        for line, record in zip(lines, actual, strict=True)
        if record != parse_expected(line)
    } == {}


def test_fuzzed_json_matches_standard_library_parser(spark):
    def parse_expected(line):
        try:
            record = json.loads(line, parse_float=Decimal, parse_constant=int)
            fields = [record.get(name) for name in ORDERS.columns]
        except (ValueError, AttributeError):
            return None
        allowed_types = [[int], [int], [str], [str], [int, Decimal, str], [str]]
        if all(
            field is None or type(field) in types
            for field, types in zip(fields, allowed_types)
        ):
            return (*fields[:4], fields[5])

    seed_lines = [
        '{"order_id": 12, "customer_id":3, "order_ts": "a", "status": "b c", "total_amount": 1.5, "currency": "E"}',
        '{"status":"1","x":{"status":[1]},"order_id":"7","order_id":7,"status":"2","total_amount":"1"}',
    ]
    lines = set(
        mutate_lines(
            seed_lines,
            ["", *'"{}[]:,\\ \t.-0e', "null", "true", '", "', "\\u0041"],
            6000,
        )
    )
    df = parse_jsonl(
        create_df(spark, [(line,) for line in lines], "line_text string"), ORDERS
    )
    actual = {
        line: None if problem else tuple(row)
        for line, *row, problem in collect_tuples(df.drop("total_amount"))
    }
    assert {
        line: actual[line] for line in lines if actual[line] != parse_expected(line)
    } == {}


def test_archive_is_restored_exactly_across_multiple_partitions(spark):
    file_keys = [("web", "b.csv"), ("web", "a.csv"), ("100%/ü*", "_x"), ("", "")]
    lines = [
        (7 * n - 99, *file_keys[n // 100], f"line {n}" + ["", "\r", "\nmore"][n % 3])
        for n in range(400)
    ]
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "11"},
    ):
        restored = restore_files(create_df(spark, lines, "customer_csv_lines"))
    lines_df = restored.with_names(read_lines(spark, restored.root, RESTORED_LAYOUT))
    expected = sorted((line[1:] for line in lines), key=lambda line: line[0])
    assert (
        collect_tuples(
            lines_df.orderBy("delivery", "src_pos").select(
                "delivery", "file_name", "line_text"
            )
        )
        == expected
    )
    assert (
        len(lines_df.inputFiles())
        > lines_df.select("file").distinct().count()
        == len(file_keys)
    )
    assert set(restored.delivery_folders()) == {delivery for delivery, _ in file_keys}


def test_names_exceeding_path_length_limit_are_restored(spark):
    delivery = "доставка" * 25
    file_name = "客户名单" * 50
    restored = restore_files(
        create_df(spark, [(1, delivery, file_name, "line")], "customer_csv_lines")
    )
    lines_df = read_lines(spark, restored.delivery_folders()[delivery], RESTORED_LAYOUT)
    assert collect_tuples(
        restored.with_names(lines_df).select("delivery", "file_name", "line_text")
    ) == [(delivery, file_name, "line")]


def test_leading_bom_is_preserved_in_archives_but_stripped_from_regular_files(
    spark, tmp_path
):
    def restore_lines(*lines):
        return restore_files(
            create_df(
                spark,
                [(n, "d", "f", line) for n, line in enumerate(lines)],
                "item_csv_lines",
            )
        ).root

    csv_with_bom = ("\ufeff" + ITEM_HEADER, "1,1,A,1,1,x")
    assert values(
        read_csv(spark, restore_lines(*csv_with_bom), ORDER_ITEMS, RESTORED_LAYOUT),
        "problem",
    ) == ["wrong header"]
    df = read_jsonl(
        spark, restore_lines("\ufeff{}", "\ufeff{}", "{}"), ORDERS, RESTORED_LAYOUT
    )
    assert collect_in_source_order(df, "problem") == [
        ("broken line",),
        ("broken line",),
        (None,),
    ]
    assert values(
        read_csv(spark, write(tmp_path / "own.csv", *csv_with_bom), ORDER_ITEMS),
        "problem",
    ) == [None]


def test_valid_csv_is_scanned_once_after_header_detection(spark, tmp_path):
    df = read_csv(
        spark, write(tmp_path / "items.csv", ITEM_HEADER, "1,1,A,1,1,x"), ORDER_ITEMS
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(df)
    assert plan.count("FileScan text") == 1 and "hashpartitioning" not in plan


def test_json_with_duplicate_nested_keys_or_very_long_number_is_valid(spark):
    lines = ['{"order_id":{"a":1,"a":2},"order_id":5,"status":":x"}']
    lines += ['{"order_id":-0,"total_amount":2.%s}' % ("5" * 1100)]
    df = parse_jsonl(create_df(spark, zip(lines), "line_text string"), ORDERS)
    assert collect_tuples(
        df.select("order_id", "status", parse_money(col("total_amount")), "problem")
    ) == [
        (5, ":x", None, None),
        (0, None, Decimal("2.56"), None),
    ]
