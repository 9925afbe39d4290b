"""Generate small test tables dominated by edge cases. All names, addresses and corrupt files are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from geomerge.sources.tables import SCHEMAS

START = datetime(2024, 3, 4, tzinfo=UTC)
NAN, INF = math.nan, math.inf

# (longitude, latitude) pairs. The last two clusters have no stored features.
CLUSTER_CENTERS = [
    (2.35, 48.85),
    (180.0, -16.5),
    (0.0, 90.0),
    (-70.0, -85.04),
    (0.0, 0.0),
    (-179.999, 65.0),
]
NAMES = [
    "Avel",
    "avel",
    " Avel ",
    "Brüm",
    "Brüm",
    "",
    " ",
    "\t",
    'Cal "Dor"',
    "a;b",
    "=x=",
    "{}",
    "ミョ😀",
    "null",
]
INVALID_NUMBERS = [
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "1,5",
    "1d",
    "0x1p3",
    "\t1",
    "1\n",
    "١",
    ".",
    "+",
    "1e",
    "--1",
    "1_0",
]
VALID_NUMBERS = ["0.25", "-1.5", " 2 ", "+.5", "3.", "1e1", "25E-2", "-0", "1e-999"]
INVALID_INTEGERS = [
    "",
    "1.0",
    " 1",
    "1 ",
    "1\n",
    "2147483648",
    "-2147483649",
    "1e2",
    "١",
    "+",
]
VALID_INTEGERS = [
    "1",
    "1",
    "1",
    "2",
    "0",
    "-3",
    "+4",
    "007",
    "60",
    "900",
    "2147483647",
    "-2147483648",
]

FEEDS = [
    (
        "JSON",
        "UTF-8",
        False,
        "ADD OR EDIT",
        "name;latitude;longitude;hit;score",
        "+hit",
    ),
    (
        "JSON",
        "UTF-16LE",
        None,
        "ADD OR EDIT",
        "name;latitude;longitude;hit;score",
        "-hit;+score",
    ),
    ("JSON", "ISO-8859-1", False, "EDIT", "latitude;longitude;hit", "-hit"),
    ("JSON", "UTF-8", True, "ADD", "name;latitude;longitude", None),
    ("JSON", "UTF-8", False, "ADD OR EDIT", "name;latitude;longitude;hit;score", ""),
    (
        "CSV",
        "UTF-8",
        True,
        "ADD OR EDIT",
        "latitude;longitude;hit;score;name",
        "hit;-score",
    ),
    ("CSV", "UTF-16LE", False, "EDIT", "name;longitude;latitude;hit", "+hit;name"),
    ("CSV", "ISO-8859-1", None, "ADD", "name;latitude;longitude;hit;score", "+hit"),
    (
        "CSV",
        "UTF-8",
        False,
        "ADD OR EDIT",
        "name;latitude;longitude;hit;name",
        "-hit;name",
    ),
    ("CSV", "UTF-8", False, "EDIT", "latitude;longitude;score;hit", None),
    ("JSON", "UTF-8", False, "ADD", "Name;latitude;longitude", None),
    ("CSV", "UTF-8", False, "ADD", "latitude;longitude;", None),
    ("CSV", "UTF-8", False, "ADD", "", None),
    ("JSON", "UTF-8", False, "ADD", "name;hit", None),
    ("CSV", "UTF-8", False, "ADD", "latitude;longitude;x;y", None),
    ("CSV", "UTF-8", False, "DELETE", "latitude;longitude;hit", None),
    ("CSV", "UTF-8", False, "ADD", "latitude;longitude;hit", "+score"),
    ("JSON", "UTF-8", False, "ADD OR EDIT", "latitude;longitude;hit", "+hit;hit"),
    ("JSON", "UTF-8", False, "EDIT", "name;latitude;longitude", "+name"),
    ("XML", "UTF-8", False, "ADD", "latitude;longitude", None),
    ("JSON", "X-NONE", False, "ADD", "latitude;longitude", None),
    ("CSV", "X-NONE", False, "ADD", "latitude;longitude", None),
]
NUM_VALID_FEEDS = 10

# Same columns as FEEDS, followed by the spatial reference and the radius.
SURVEY_FEEDS = [
    (
        "CSV",
        "Shift_JIS",
        False,
        "ADD OR EDIT",
        "name;x;y;z;stock;volume",
        "-stock;+volume;name",
        "WebMercator",
        None,
    ),
    (
        "JSON",
        "Shift_JIS",
        False,
        "ADD OR EDIT",
        "name;x;y;z;stock;volume",
        "+stock",
        "Wgs84",
        25,
    ),
    (
        "JSON",
        "GBK",
        False,
        "ADD OR EDIT",
        "name;x;y;z;stock;volume",
        "-stock;+volume",
        None,
        4,
    ),
    ("CSV", "EUC-KR", True, "EDIT", "x;y;name;volume", "volume;name", None, 1000),
    (
        "JSON",
        "UTF-32BE",
        False,
        "ADD OR EDIT",
        "x;y;name;stock",
        None,
        "WebMercator",
        0,
    ),
    ("CSV", "UTF-32LE", None, "ADD", "y;x;z;name", None, "WebMercator", 10),
    (
        "CSV",
        "windows-1252",
        False,
        "EDIT",
        "name;latitude;longitude;stock",
        "-stock",
        "WebMercator",
        20,
    ),
    ("CSV", "UTF-8", False, "ADD", "x;y", None, "LocalGrid", 10),
    ("CSV", "UTF-8", False, "ADD", "x;y", None, None, -1),
    ("CSV", "UTF-8", False, "ADD", "x;y", "x", None, None),
    ("CSV", "UTF-8", False, "ADD", "x;y;hit", None, None, None),
    ("CSV", "X-NONE", False, "ADD", "x;y", None, None, None),
]
NUM_VALID_SURVEY_FEEDS = 7
_FEED_COLUMNS = (
    "file_type",
    "charset",
    "has_header",
    "operation",
    "field_list",
    "update_list",
)

EDGE_CASE_JSON = [
    "",
    " \r\n\t",
    "[]",
    "{}",
    "null",
    "7",
    '"text"',
    "[[]]",
    "[null]",
    "<html>gateway</html>",
    "@",
    " @ ",
    "[@,]",
    "[@] x",
    "@,@",
    "@ @",
    "[@][@]",
    "[@],[@]",
    "[@]]",
    "[@,7]",
    "[@,[@]]",
    "/* */[@]",
    '[@],[{"end":""}]]',
    '[@] "',
    "@],[@",
]
EDGE_CASE_JSON_MEMBERS = [
    '"hit":null',
    '"hit":true',
    '"hit":01',
    '"hit":+1',
    '"hit":1.',
    '"name":1.50',
    '"name":-0',
    '"name":1E+2',
    '"name":false',
    '"name":{"a":1}',
    '"name":[]',
    '"n\\u0061me":"\\u00e9\\n\\"\\\\"',
    '"name":"\\q"',
    '"name":"a\tb"',
    "'name':'x'",
    '"other":NaN',
    '"other":{"hit":"9","deep":[1,{"a":"},{"}]}',
    '"":""',
    "1:2",
    '"HIT":"x"',
]
EDGE_CASE_CSV_LINES = [
    "",
    "   ",
    " \r",
    "\t",
    '"open;1;2;3;4',
    "1;2",
    '"1"x;"2";"3";"4";"a""b"c\rd',
    '\r"1";2\r;3;4;a"b',
    '1;2;3;4;"x\r',
]
EDGE_CASE_PAGES = [
    None,
    "",
    "<html>down</html>",
    "[]",
    "[{}]",
    "{}",
    "{} {}",
    '{"folders": ["a"',
    '{"error": null, "folders": ["a"]}',
    '{"folders": "a", "layers": "a"}',
    '{"folders": [1], "layers": [1]}',
    '{"folders": null, "layers": null}',
    '{"services": {"name": "s", "type": "FeatureServer"}, "layers": {"id": 1, "name": "l"}}',
    '{"services": [{"name": 1, "type": "FeatureServer"}], "layers": [{"id": "1", "name": "l"}]}',
    '{"folders": ["a"], "layers": [{"id": 1.5, "name": "l"}]}',
    '{"folders": 3, "layers": [{"id": -1, "name": "l"}]}',
    '{"services": ["s"], "layers": [{"id": 2147483648, "name": "l"}]}',
    '{"Error": 1, "x": {"error": 1}, "folders": ["b"]}',
]


TABLES = [*SCHEMAS, "places", "assets"]
POINT = pa.struct(
    {"x": pa.float64(), "y": pa.float64(), "z": pa.float64(), "srid": pa.int32()}
)
NARROW_TYPES = {
    "hit": pa.int32(),
    "stock": pa.int32(),
    "radius": pa.int32(),
    "batch_size": pa.int32(),
    "geom": POINT,
}


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    """Write one Parquet file per table, with its rows in random order."""
    generator = _TableGenerator(seed)
    for name in TABLES:
        rows = list(getattr(generator, name)())
        generator.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        column_types = {
            f.name: (
                f.type if f.type == pa.string() else NARROW_TYPES.get(f.name, f.type)
            )
            for f in table.schema
        }
        pq.write_table(
            table.cast(pa.schema(column_types)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _TableGenerator(random.Random):
    """Seeded test data generator. Each table has a method of the same name that yields its rows."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.stored = (
            [self.near(self.choice(CLUSTER_CENTERS[:4]), 0.02) for _ in range(40)]
            + CLUSTER_CENTERS[:4]
            + [(-180.0, -16.5)]
        )
        self.stored += [
            self.near(self.choice(self.stored[:12]), 0.0001) for _ in range(40)
        ]
        self.unknown = [
            self.near(self.choice(CLUSTER_CENTERS), 0.02) for _ in range(60)
        ] + [(0.0, 0.0), (-0.0, -0.0)]

    def mostly(self, default, alternatives, alternative_rate: float = 0.1):
        return (
            self.choice(alternatives) if self.random() < alternative_rate else default
        )

    def near(self, center, max_offset: float) -> tuple[float, float]:
        x, y = (coord + self.uniform(-max_offset, max_offset) for coord in center)
        x = self.uniform(-180, 180) if center[1] == 90 else (x + 180) % 360 - 180
        return round(x, 6), round(min(y, 180 - y), 6)

    def position(self, known_rate: float = 0.6) -> tuple[float, float]:
        points = self.stored if self.random() < known_rate else self.unknown
        point = self.choice(self.mostly(points, [points[-3:]], 0.3))
        return self.mostly(
            point, [self.near(point, 0.0001)], 0.4 if known_rate < 1 else 0.02
        )

    def moment(self) -> datetime:
        return START + timedelta(
            days=self.choice([0, 1, 30, 45]),
            microseconds=self.randrange(20) * 1_799_999_999,
        )

    def values(self, invalid_rate: float, known_rate: float = 0.6) -> dict:
        x, y = (
            self.choice(["{!r}", "{:.7f}", " {!r} ", "{:.9e}"]).format(coord)
            for coord in self.position(known_rate)
        )
        return {
            "name": self.choice(NAMES),
            "latitude": self.mostly(y, [*INVALID_NUMBERS, "90.001"], invalid_rate),
            "longitude": self.mostly(
                x, [*INVALID_NUMBERS, "-180.5", "1e300"], invalid_rate
            ),
            "hit": self.mostly(
                self.choice(VALID_INTEGERS), INVALID_INTEGERS, invalid_rate
            ),
            "score": self.mostly(
                self.choice(VALID_NUMBERS), INVALID_NUMBERS, invalid_rate
            ),
        }

    def geometry(self, x: float, y: float, srid: int):
        x, y = self.mostly(
            (x, y), [(None, y), (x, NAN), (INF, y), (None, None), (y, x), (x, y + 200)]
        )
        return self.mostly(
            {
                "x": x,
                "y": y,
                "z": self.choice([None, 5.5]),
                "srid": self.mostly(srid, [None, 1]),
            },
            [None],
            0.04,
        )

    def with_copies(self, row: dict) -> list[dict]:
        return [row] * self.mostly(1, [2, 5])

    def feeds(self):
        for feed_id, settings in enumerate(FEEDS):
            yield {
                "feed_id": feed_id,
                "feed_name": self.mostly(f"feed-{feed_id}", [None]),
                **dict(zip(_FEED_COLUMNS, settings)),
            }

    def payloads(self):
        for index in range(420):
            feed_id = self.mostly(
                self.randrange(NUM_VALID_FEEDS), range(len(FEEDS)), 0.25
            )
            file_type, charset, has_header, operation, field_list, _ = FEEDS[feed_id]
            invalid_rate, known_rate = self.mostly(0, [0.1]), self.choice(
                [0.6, 1 if operation == "EDIT" else 0.3, 1]
            )
            records = [
                self.values(invalid_rate, known_rate)
                for _ in range(self.choice([0, 1, 1, 2, 3, 8]))
            ]
            records = [
                [(name, record.get(name, "1")) for name in field_list.split(";")]
                for record in records
            ]
            text = (
                self.json_text(records)
                if file_type == "JSON"
                else self.csv_text(records, field_list * bool(has_header))
            )
            codec = self.mostly(
                charset if charset != "X-NONE" else "UTF-8",
                ["ISO-8859-1", "UTF-8"],
                0.04,
            )
            body = (self.mostly("", ["\ufeff"]) + text).encode(codec, "ignore")
            body = self.mostly(
                body,
                [
                    body[:-1],
                    body[: len(body) // 2],
                    body + b"\x00\xd8",
                    b"\xed\xa0\x80" + body,
                ],
                0.05,
            )
            yield from self.with_copies(
                {
                    "payload_id": 7 * index - 50,
                    "feed_id": self.mostly(feed_id, [99], 0.01),
                    "file_name": self.choice(["a.txt", "../b", ""]),
                    "sent_at": self.mostly(self.moment(), [None]),
                    "body": body,
                }
            )

    def survey_feeds(self):
        for feed_id, settings in enumerate(SURVEY_FEEDS):
            feed_config = dict(
                zip([*_FEED_COLUMNS, "spatial_reference", "radius"], settings)
            )
            yield {"feed_id": feed_id, "feed_name": f"survey-{feed_id}", **feed_config}

    def survey_payloads(self):
        for payload_id in range(220):
            feed_id = self.mostly(
                self.randrange(NUM_VALID_SURVEY_FEEDS), range(len(SURVEY_FEEDS)), 0.2
            )
            file_type, charset, has_header, _, field_list, _, spatial_reference, _ = (
                SURVEY_FEEDS[feed_id]
            )
            readings = [
                self.reading(spatial_reference)
                for _ in range(self.choice([0, 1, 2, 5]))
            ]
            readings += [
                {**reading, "z": "9"} for reading in self.mostly([], [readings], 0.3)
            ]
            records = [
                [(name, reading.get(name, "1")) for name in field_list.split(";")]
                for reading in readings
            ]
            header = field_list * bool(has_header)
            text = (
                self.json_text(records)
                if file_type == "JSON"
                else self.csv_text(records, header)
            )
            body = (self.mostly("", ["\ufeff"]) + text).encode(
                charset.replace("X-NONE", "UTF-8"), "ignore"
            )
            body = self.mostly(
                body,
                [body[:-1], body.replace(b"A", b"\xff"), body.replace(b"l", b"\x81")],
                0.2,
            )
            row = {
                "payload_id": payload_id,
                "feed_id": feed_id,
                "file_name": "walk",
                "sent_at": START,
                "body": body,
            }
            yield from self.with_copies(row)

    def reading(self, spatial_reference: str | None) -> dict:
        x = 261600 + 4 * self.randrange(130)
        y = 6249447 + 4 * self.randrange(-2, 8)
        longitude = math.degrees(x / 6378137) + 1e-6
        latitude = math.degrees(math.atan(math.sinh(y / 6378137))) + 1e-6
        point = (
            {"x": longitude, "y": latitude}
            if spatial_reference == "Wgs84"
            else {"x": x, "y": y}
        )
        return {
            **{
                name: repr(value)
                for name, value in {
                    **point,
                    "longitude": longitude,
                    "latitude": latitude,
                }.items()
            },
            # In Shift_JIS or GBK, the trail bytes of these characters collide with an ASCII backslash or bracket.
            "name": self.choice(["Avel", "表ソ", "能", "乗", "ゾ", "한글", "Brüm €"]),
            "stock": self.mostly(self.choice(VALID_INTEGERS), INVALID_INTEGERS, 0.03),
            "volume": self.choice(VALID_NUMBERS),
        }

    def json_text(self, records) -> str:
        def format_value(text: str) -> str:
            return (
                text
                if text in ("1", "0.25")
                else json.dumps(text, ensure_ascii=self.random() < 0.5)
            )

        def format_object(record) -> str:
            members = [
                f"{json.dumps(name)} : {format_value(value)}" for name, value in record
            ]
            return (
                "{"
                + ",".join(
                    self.mostly(
                        members,
                        [
                            members[1:],
                            *(
                                [*members, edge_case]
                                for edge_case in EDGE_CASE_JSON_MEMBERS
                            ),
                        ],
                        0.08,
                    )
                )
                + "}"
            )

        objects = [format_object(record) for record in records]
        return self.mostly(
            "[" + ",\n".join(objects) + "]",
            [template.replace("@", [*objects, "{}"][0]) for template in EDGE_CASE_JSON],
            0.25,
        )

    def csv_text(self, records, header: str) -> str:
        def format_value(value: str) -> str:
            return (
                '"' + value.replace('"', '""') + '"'
                if ";" in value or self.random() < 0.2
                else value
            )

        lines = [
            header,
            *(
                ";".join(format_value(value) for _, value in record)
                + self.mostly("", [";more"])
                for record in records
            ),
        ]
        lines.insert(
            self.randrange(len(lines) + 1), self.mostly("", EDGE_CASE_CSV_LINES, 0.25)
        )
        return self.choice(["\n", "\r\n"]).join(lines)

    def hit_records(self):
        uploads = []
        for upload_id in range(-5, 260):
            invalid_rate, known_rate, feed_id = (
                self.mostly(0, [0.15], 0.2),
                self.choice([0.3, 0.8, 1]),
                self.choice([0, 0, 1, 2, 99]),
            )
            records = [
                {
                    "feed_id": self.mostly(feed_id, [3], 0.02),
                    "logged_at": self.mostly(
                        self.moment(),
                        [None, datetime(1969, 12, 31, 23, 59, 59, 5, UTC)],
                    ),
                    **{
                        name: self.mostly(
                            value,
                            [None],
                            invalid_rate if name.endswith("itude") else 0.15,
                        )
                        for name, value in self.values(invalid_rate, known_rate).items()
                    },
                    "remark": self.choice([None, "", "seen"]),
                }
                for _ in range(self.choice([1, 1, 2, 3, 12]))
            ]
            if uploads:
                earlier_records = self.choice(uploads)[1]
                records = self.mostly(
                    records,
                    [
                        earlier_records,
                        earlier_records,
                        earlier_records[::-1],
                        earlier_records * 2,
                    ],
                    0.15,
                )
            uploads.append((upload_id, records))
        arrival_order = [upload for upload in uploads for _ in upload[1]]
        self.shuffle(arrival_order)
        record_iterators = {upload_id: iter(records) for upload_id, records in uploads}
        for index, (upload_id, _) in enumerate(arrival_order):
            yield {
                "seq": 2**62 + 3 * index,
                "upload_id": upload_id,
                "received_at": self.moment(),
                **next(record_iterators[upload_id]),
            }

    def places(self):
        for index, (x, y) in enumerate(self.stored + self.choices(self.stored, k=20)):
            yield {
                "oid": (index * 37) % 211 - 9,
                "name": self.choice([*NAMES, None, None]),
                "latitude": self.mostly(y, [None, NAN, y - 0.01, 91.0], 0.2),
                "longitude": self.mostly(x, [None, INF]),
                "hit": self.choice([None, None, 0, 5, 99, 100, -7, 2147483600]),
                "score": self.choice([None, None, 0.0, 1.5]),
                "created_at": self.mostly(START, [None]),
                "geom": self.geometry(x, y, 4326),
            }

    def assets(self):
        for oid in range(60):
            yield {
                "oid": oid,
                "name": self.choice([*NAMES, None]),
                "stock": self.choice([None, 0, 40, -2147483648]),
                "volume": self.choice([None, 2.5]),
                "geom": self.geometry(
                    261600.0 + 12 * self.randrange(20),
                    6249447.0 + 16 * self.randrange(2),
                    3857,
                ),
            }

    def survey_records(self):
        for seq in range(600):
            x = 261600 + 2 * self.randrange(200)
            y = 6249447 + 2 * self.randrange(-8, 20)
            lon_lat = repr(math.degrees(x / 6378137) + 1e-6), repr(
                math.degrees(math.atan(math.sinh(y / 6378137))) + 1e-6
            )
            typical_positions = [
                (self.choice([None, "WebMercator"]), str(x), str(y), None, None),
                (None, str(x), str(y), "1", "2"),
                ("Wgs84", *lon_lat, None, None),
                (
                    self.choice([None, "Wgs84", "WebMercator"]),
                    self.choice([None, "x"]),
                    None,
                    *lon_lat,
                ),
            ]
            edge_case_positions = [
                ("wgs84", "1", "2", None, None),
                ("", None, None, *lon_lat),
                ("Wgs84", str(x), str(y), None, None),
                ("Wgs84", "0", "-90", None, None),
                (None, None, None, "0", "90"),
                (None, "", "", *lon_lat),
                (None, str(x), None, None, "3"),
            ]
            invalid_rate = 0.2 if seq // 6 % 4 == 0 else 0
            yield {
                "seq": seq - 300,
                "upload_id": seq // 6,
                "device_id": self.choice([None, 1, 2]),
                "logged_at": self.moment(),
                **dict(
                    zip(
                        ("spatial_reference", "x", "y", "longitude", "latitude"),
                        self.mostly(
                            self.choice(typical_positions),
                            edge_case_positions,
                            invalid_rate,
                        ),
                    )
                ),
                "z": self.mostly(
                    self.choice([None, *VALID_NUMBERS]), INVALID_NUMBERS, invalid_rate
                ),
                "name": self.choice([*NAMES, None, None]),
                "stock": self.mostly(
                    self.choice([None, *VALID_INTEGERS]), INVALID_INTEGERS, invalid_rate
                ),
                "volume": self.mostly(
                    self.choice([None, *VALID_NUMBERS]), INVALID_NUMBERS, invalid_rate
                ),
            }

    def area_searches(self):
        for search_id in range(120):
            x, y = self.mostly(
                self.position(),
                [(None, 1.0), (NAN, 1.0), (1.0, INF), (181.0, 0.0), (-177.65, -48.85)],
            )
            radius = self.choice(
                [None, 0, 0, -1, 1, 10, 1000, 25_000, 15_000_000, 2**31 - 1]
            )
            yield {
                "search_id": search_id,
                "latitude": y,
                "longitude": x,
                "radius": radius,
            }

    def load_log(self):
        for load_id in range(400):
            yield from self.with_copies(
                {
                    "load_id": load_id,
                    "feed_id": self.choice([1, 1, 1, 2, 3, 100 + load_id]),
                    "file_name": self.choice(
                        ["a", "A", "", f"file-{self.randrange(40)}"]
                    ),
                    "started_at": self.mostly(self.moment(), [START], 0.3),
                    "operation": self.mostly(
                        self.choice(["ADD", "EDIT"]), ["", f"other-{load_id}"]
                    ),
                    "payload_bytes": self.choice([None, 0, -5, 900, 10**12]),
                    "records": self.choice([None, 0, 3, 40, 500]),
                    "duration_ms": self.choice([None, 0, 0, 70, 9000]),
                    "status": self.choice(
                        [
                            "SUCCESS",
                            "SUCCESS",
                            "SUCCESS",
                            "FAILED",
                            "FAILED",
                            None,
                            "success",
                        ]
                    ),
                }
            )

    def address(self) -> dict:
        return {
            "server_url": self.choice(
                [
                    "https://a.example",
                    "https://a.example",
                    "http://b.example/gis",
                    "ftp://c.example",
                ]
            ),
            "folder": self.choice(["", "", "a", "é"]),
            "service": self.choice(["s", "s", "S", "t/u"]),
        }

    def catalog_docs(self):
        for doc_id in range(260):
            document = {
                "folders": self.choices(
                    ["a", "a", "é", "gone", "", None], k=self.randrange(7)
                ),
                "services": [
                    {
                        "name": self.choice(["s", "s", "S", "t/u", "v", None]),
                        "type": self.mostly("FeatureServer", ["MapServer", None]),
                    }
                    for _ in range(self.randrange(8))
                ]
                + [None, {}],
                "layers": [
                    self.mostly(
                        {"name": self.choice("llLm"), "id": self.randrange(3)},
                        [None, {"id": 1}],
                    )
                    for _ in range(4)
                ],
                "tables": [{"id": 9, "name": "l"}],
            }
            address = {
                **self.address(),
                **self.mostly({}, [{"service": ""}], 0.35),
                **self.mostly({}, [{"server_url": f"x{doc_id}"}]),
            }
            body = self.mostly(
                json.dumps(document, indent=self.choice([None, 1])),
                EDGE_CASE_PAGES,
                0.3,
            )
            yield from self.with_copies(
                {"doc_id": doc_id, **address, "fetched_at": self.moment(), "body": body}
            )

    def layer_schemas(self):
        field_types = ["INTEGER", "INTEGER", "DOUBLE", "TEXT", "TEXT", "DATE", None]
        for schema_id in range(150):
            fields = [
                {
                    "name": self.choice(["name", "hit", "hit", "Hit", "", None]),
                    "type": self.choice(field_types),
                }
                for _ in range(8)
            ]
            yield {
                "schema_id": schema_id,
                **self.address(),
                "layer_name": self.choice("llLm"),
                "editable": self.mostly(True, [False, None], 0.2),
                "geometry_type": self.mostly("POINT", ["POLYGON", None], 0.2),
                "layer_fields": self.mostly([*fields, None], [None, []]),
            }

    def layer_targets(self):
        for target_id in range(400):
            address = {**self.address(), "layer_name": self.choice("llLm")}
            yield {
                "target_id": target_id,
                **{
                    column: self.mostly(value, [None, "", "https://z"], 0.06)
                    for column, value in address.items()
                },
                "operation": self.choice(["ADD", "EDIT", "ADD OR EDIT", "add", None]),
                "field_list": self.choice(
                    [None, "", "hit", "hit", "name;hit", "hit;hit;", " hit;Hit", "+hit"]
                ),
                "update_list": self.choice(
                    [None, "", "+hit", "-name;hit", "++hit", "+", "hit;"]
                ),
                "spatial_reference": self.choice(
                    [None, "Wgs84", "WebMercator", "", "WGS84"]
                ),
                "batch_size": self.choice([None, 1, 0, -1]),
                "radius": self.choice([None, 0, 5, -1]),
            }
