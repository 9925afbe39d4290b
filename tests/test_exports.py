"""Tests that large files yield the same records regardless of split boundaries. The malformed files are synthetic."""

import json
import random
from functools import partial

import pytest

from geomerge import Export, Rule, load_exports, read_exports
from geomerge.plans.concurrency import run_concurrently
from tests.by_hand import csv_values, scalar
from tests.support import collect_dicts, make_layer, get_physical_plan

FIELDS = ["name", "hit"]
FRAGMENTS = [
    '"',
    "\\",
    "\\\\",
    ",",
    ";",
    "[",
    "]",
    "{",
    "}",
    '"},{"',
    " ",
    "\r",
    "é",
    "😀",
    "\u0a0a",
    "\u2c22",
    "\ufeff",
]


def random_text(rng: random.Random) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))


def read_across_range_sizes(
    spark, exports: list[Export], sizes=(1, 3, 50, 10**6), **limits
) -> list[list[tuple | None]]:
    """Return each file's record values, asserting they are identical and numbered from 1 for every byte range size."""

    def read(size: int) -> list[list[tuple | None]]:
        records_by_file = [[] for _ in exports]
        for row in collect_dicts(
            read_exports(spark, exports, 0, size, **limits)
            .coalesce(4)
            .checkpoint()
            .orderBy("seq")
        ):
            records_by_file[row["upload_id"]].append(
                (row["name"], row["hit"]) if row["readable"] else None
            )
            assert row["seq"]["record_no"] == len(records_by_file[row["upload_id"]])
        return records_by_file

    first, *others = run_concurrently(spark, [partial(read, size) for size in sizes])
    assert all(other == first for other in others)
    return first


def write_exports(
    folder, file_type: str, contents: list[tuple[bytes, str]], **options
) -> list[Export]:
    for index, (data, _) in enumerate(contents):
        (folder / str(index)).write_bytes(data)
    return [
        Export(folder / str(i), file_type, FIELDS, charset, **options)
        for i, (_, charset) in enumerate(contents)
    ]


def test_json_array_elements_match_json_loads(spark, tmp_path):
    rng = random.Random(1)
    items = [
        {
            "via": [{"name": random_text(rng)}, [1, [2]]],
            "name": random_text(rng),
            "hit": hit,
        }
        for hit in range(25)
    ]
    items += [
        {"name": "\\" * 60, "hit": True},
        {"name": None, "hit": 1},
        {"hit": 1},
        7,
        "a,b",
        [items[0]],
        items[1],
    ]
    texts = [
        json.dumps(items, ensure_ascii=False, separators=",:"),
        f"\ufeff\n {json.dumps(items[-9:], indent=1)}\n",
    ]
    contents = [(texts[0], "UTF-8"), (texts[1], "UTF-8"), (texts[0], "UTF-16BE")]
    exports = write_exports(
        tmp_path,
        "JSON",
        [(text.encode(charset), charset) for text, charset in contents],
    )

    def extract_values(item) -> tuple | None:
        values = (
            tuple(scalar(item.get(name)) for name in FIELDS)
            if isinstance(item, dict)
            else (None,)
        )
        return None if None in values else values

    expected = [
        list(map(extract_values, json.loads(text.lstrip("\ufeff"), parse_int=str)))
        for text, _ in contents
    ]
    assert read_across_range_sizes(spark, exports) == expected


def test_malformed_json_array_keeps_valid_elements_and_flags_corrupt_ones(
    spark, tmp_path
):
    element = '{"name":"a","hit":1.50}'
    record = ("a", "1.50")
    expected = {
        "": [],
        " [ ]\n": [],
        f"[{element},{element[:9]}": [record, None],
        f"[{element},{element}": [record, None],
        f"[{element},": [record, None],
        f"[{element},,{element}] and more": [record, None, None],
        f'[{element},{{"name":"{"long" * 2000}","hit":1}},{element}]': [
            record,
            None,
            record,
        ],
        f'[{{"name":"{"long" * 1200}","hit":1}}]': [("long" * 1200, "1")],
        "<html>": [None],
    }
    exports = write_exports(
        tmp_path, "JSON", [(text.encode(), "UTF-8") for text in expected]
    )
    assert read_across_range_sizes(
        spark, exports, (7, 10**6), longest_record=5000
    ) == list(expected.values())


def test_multibyte_csv_lines_match_whole_file_decoding(spark, tmp_path):
    rng = random.Random(2)
    text = "\n".join(
        rng.choice([f"{random_text(rng)};😀{hit}"] * 5 + ["", " \r", "short"])
        for hit in range(40)
    )
    contents = [
        (f"\ufeffheader\n{text}".encode(name), name)
        for name in ("UTF-16LE", "UTF-32BE", "UTF-8")
    ]
    contents += [
        (text.encode("UTF-16"), "UTF-16"),
        ("a\nソ表;1\n".encode("Shift_JIS"), "Shift_JIS"),
    ]
    contents += [
        (
            "a\n\udc00;\ud800\nb;1".encode("UTF-16BE", "surrogatepass") + b"\x00",
            "UTF-16BE",
        )
    ]

    def parse_whole_file(data: bytes, charset: str) -> list[tuple | None]:
        lines = data.decode(charset, "replace").removeprefix("\ufeff").split("\n")
        rows = [csv_values(line) for line in lines if line.strip(" \r")][1:]
        return [tuple(row[:2]) if len(row) >= 2 else None for row in rows]

    exports = write_exports(tmp_path, "CSV", contents, has_header=True)
    assert read_across_range_sizes(spark, exports) == [
        parse_whole_file(*content) for content in contents
    ]


def test_json_array_is_read_in_parallel_and_only_invalid_records_are_rejected(
    spark, tmp_path
):
    items = [
        {"latitude": 1, "longitude": 2, "hit": "x" if hit == 30_000 else hit}
        for hit in range(1, 50_001)
    ]
    (file := tmp_path / "export.json").write_text(json.dumps(items))
    exports = [Export(file, "JSON", list(items[0]))]
    records = read_exports(spark, exports)
    assert get_physical_plan(records).count("Exchange") == 1
    partition_counts = (
        records.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(count for _, count in partition_counts) < 12_500

    load = load_exports(make_layer(spark, []), exports, Rule("ADD"))
    assert (
        load.merged.layer.features.where("hit = inserted_by.record_no").count()
        == 49_999
    )
    assert load.rejected.select("file", "seq.record_no", "reason").collect() == [
        (str(file), 30_000, "hit")
    ]


@pytest.mark.parametrize(
    ("file_type", "charset"),
    [("JSON", "Shift_JIS"), ("CSV", "cp500"), ("XML", "UTF-8")],
)
def test_non_splittable_formats_are_rejected(file_type, charset):
    with pytest.raises(ValueError):
        Export("anywhere", file_type, FIELDS, charset)
