"""Compare text parsing and decoding with Python's on random input. All malformed inputs are synthetic."""

import random

import pytest

from geomerge import (
    WEB_MERCATOR,
    CsvDialect,
    PayloadFolder,
    PayloadFormat,
    Reading,
    Rule,
    load_payloads,
    load_uploads,
    read_large_csv,
)
from geomerge.functions import json
from geomerge.functions.charsets import decode_text, with_decoded_text
from geomerge.functions.numbers import to_integer, to_number
from geomerge.functions.sql import literal
from geomerge.reports.payloads import csv_records, json_records
from geomerge.sources.payloads import single_feed
from tests.by_hand import csv_values, integer, json_objects, number, scalar
from tests.support import make_df, make_layer


def random_concatenations(tokens, count: int, max_tokens: int):
    rng = random.Random(0)
    return [
        tokens[0][:0].join(rng.choices(tokens, k=rng.randrange(max_tokens + 1)))
        for _ in range(count)
    ]


def evaluate(spark, expression: str, values: list, data_type: str = "string") -> list:
    return (
        make_df(spark, [(value,) for value in values], f"input {data_type}")
        .selectExpr(expression)
        .toArrow()[0]
        .to_pylist()
    )


def test_only_plain_decimals_parse_as_numbers(spark):
    texts = random_concatenations(
        [
            *"0011923+-..eE dfxp,_/\t\n\0\x7f٣",
            "999",
            "2147483647",
            "NaN",
            "inf",
            "0x1",
            "0X1p1",
        ],
        40_000,
        5,
    )
    assert evaluate(spark, to_number("input"), texts) == list(map(number, texts))
    assert evaluate(spark, to_integer("input"), texts) == list(map(integer, texts))


@pytest.mark.parametrize(
    "charset",
    [
        "UTF-8",
        "ISO-8859-1",
        "UTF-16LE",
        "UTF-16BE",
        "US-ASCII",
        "windows-1252",
        "KOI8-R",
    ],
)
def test_undecodable_bytes_are_replaced(spark, charset):
    bodies = random_concatenations(
        [
            bytes([byte])
            for byte in b"\x00a\n$\\\x80\x81\x9f\xa0\xbb\xbf\xc0\xc3\xd8\xdc\xe0\xed\xef\xf0\xf4\xfe\xff"
        ],
        20_000,
        9,
    )
    expected = [body.decode(charset, "replace").removeprefix("﻿") for body in bodies]
    assert (
        evaluate(
            spark, decode_text("input", literal(charset), [charset]), bodies, "binary"
        )
        == expected
    )


def test_utf_16_decoding_respects_byte_order_mark(spark):
    bodies = [
        "﻿é".encode("utf-16-le"),
        "﻿é".encode("utf-16-be"),
        "é".encode("utf-16-be"),
    ]
    assert (
        evaluate(spark, decode_text("input", "'UTF-16'", ["UTF-16"]), bodies, "binary")
        == ["é"] * 3
    )


def test_decodes_multi_byte_charsets_in_mixed_charset_input(spark):
    rows = [
        (b"\x95\x5c;\xff\x83\x5c\x83", "Shift_JIS", "表;\ufffdソ\ufffd"),
        (b"\x81\x5c\xff;\x81;", "GBK", "乗\ufffd;\ufffd;"),
        ("\ufeff😀".encode("utf-32-le") + b"\xff" * 4, "UTF-32LE", "😀\ufffd"),
        ("é".encode(), "UTF-8", "é"),
        (b"a", "EUC-KR", None),
    ]
    df = make_df(spark, rows, "body binary, charset string, expected string")
    decoded_rows = with_decoded_text(
        df, "body", "charset", ["UTF-8", "Shift_JIS", "GBK", "UTF-32LE"]
    ).collect()
    assert [row.text for row in decoded_rows] == [row.expected for row in decoded_rows]
    with pytest.raises(ValueError):
        decode_text("body", "charset", ["Shift_JIS"])


@pytest.mark.parametrize(
    ("separator", "quote"),
    [(";", '"'), ("|", "'"), ("\t", "$"), ("^", "\\"), ("d", "é")],
)
def test_csv_splitting_matches_reference_parser(spark, separator, quote):
    lines = random_concatenations(
        [separator, quote, quote, "a", " ", "\r", " "], 10_000, 10
    )
    expected = [csv_values(line, separator, quote) for line in lines]
    assert (
        evaluate(spark, CsvDialect(separator, quote).values("input"), lines) == expected
    )


def test_json_validation_and_parsing_match_standard_library(spark):
    rng, texts = random.Random(1), []
    tokens = [
        *"[]{},:\" \\=-.e01\n'",
        "true",
        "null",
        '"a"',
        "\\u0061",
        "{}",
        '"end"',
        "",
    ]
    for _ in range(30_000):
        text = rng.choice(
            [
                '[{"a":-1.50e1,"b":"x\\"y"},{"a":[true,{}]}]',
                '{"a":"1","a":null,"":false}',
                "[]",
            ]
        )
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset] + rng.choice(tokens) + text[offset + rng.randrange(2) :]
            )
        texts.append(text)
    members_expr = f"transform({json.keys('obj')}, key -> array(key, {json.scalar_text(json.get_member('obj', 'key'))}))"
    expected = [
        items
        and [[[key, scalar(value)] for key, value in item.items()] for item in items]
        for items in map(json_objects, texts)
    ]
    assert (
        evaluate(
            spark,
            f"transform({json.parse_objects('input')}, obj -> {members_expr})",
            texts,
        )
        == expected
    )


def test_very_long_values_are_not_truncated(spark):
    name = 'a"\\' * 200_000
    assert evaluate(
        spark, CsvDialect().values("input"), ['"' + name.replace('"', '""') + '";1']
    ) == [[name, "1"]]
    value_expr = json.scalar_text(
        json.get_member(f"{json.parse_objects('input')}[0]", "'name'")
    )
    assert evaluate(
        spark,
        value_expr,
        ['{"name":"' + name.replace("\\", "\\\\").replace('"', '\\"') + '"}'],
    ) == [name]


def test_payload_folder_reads_all_payloads_including_empty_files(spark, tmp_path):
    (tmp_path / "feed_id=4").mkdir()
    for name, body in {
        "7 relevé+%20.csv": b"a",
        "8 vide é+.csv": b"",
        "other.csv": b"b",
        "_partial": b"c",
    }.items():
        (tmp_path / "feed_id=4" / name).write_bytes(body)
    rows = (
        PayloadFolder(tmp_path, id_pattern=r"^(\d+) ")
        .read(spark)
        .orderBy("file_name")
        .collect()
    )
    assert rows[:2] == [(1, 4, "7 relevé+%20.csv", b"a"), (2, 4, "8 vide é+.csv", b"")]
    assert rows[2:] == [(3, 4, "other.csv", b"b")]


def test_reads_csv_and_json_records_from_folder(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("name,hit\n'5 €, net',2\n".encode("windows-1252"))
    (tmp_path / "a.json").write_text('[{"hit": 1.50, "name": "x"}]')
    feed_df = single_feed(
        spark, "CSV", "name;hit", charset="windows-1252", has_header=True
    )
    payload_format = PayloadFormat(CsvDialect(",", "'"), ["windows-1252"])
    csv_df = csv_records(
        PayloadFolder(tmp_path / "*.csv", feed_id=1).read(spark),
        feed_df,
        form=payload_format,
    )
    json_df = json_records(
        PayloadFolder(tmp_path / "*.json", feed_id=1).read(spark),
        single_feed(spark, "JSON", "name;hit"),
    )
    assert csv_df.select("name", "hit").union(
        json_df.select("name", "hit")
    ).collect() == [
        ("5 €, net", "2"),
        ("x", "1.50"),
    ]


def test_loads_xyz_coordinates_in_named_spatial_reference(spark):
    payloads_df = make_df(
        spark,
        [(1, 1, b"pump;180;0;12.5")],
        "payload_id bigint, feed_id bigint, body binary",
    )
    read_options = Reading(coordinates=("x", "y", "z"), spatial_reference="Wgs84")
    load = load_payloads(
        make_layer(spark, [], WEB_MERCATOR),
        payloads_df,
        single_feed(spark, "CSV", "name;x;y;z"),
        Rule("ADD"),
        reading=read_options,
    )
    assert load.merged.layer.features.first().geom == pytest.approx(
        (20_037_508.343, 0, 12.5, WEB_MERCATOR), abs=0.001
    )


def test_large_csv_preserves_record_order_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    lines = [
        "name;latitude;longitude;hit",
        *(f'"é;{record_no}";1;2;1\r\n' for record_no in range(1, 3001)),
    ]
    (tmp_path / "large.csv").write_bytes("\n".join(lines).encode("ISO-8859-1"))
    (tmp_path / "short.csv").write_text("header\nwhole;5;5;1\ncut;5")
    records_df = read_large_csv(
        spark, tmp_path, lines[0].split(";"), charset="ISO-8859-1", has_header=True
    )
    assert records_df.where("name = 'é;' || seq.record_no").count() == 3000

    load = load_uploads(
        make_layer(spark, []), records_df, Rule("ADD OR EDIT", "+hit;name")
    )
    assert load.merged.layer.features.select("name", "hit").collect() == [
        ("é;3000", 3000)
    ]
    assert sorted(load.statuses.select("status", "records").collect()) == [
        ("FAILED", 2),
        ("SUCCESS", 3000),
    ]
