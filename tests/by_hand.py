"""Naive reference implementations of parsing and loading, one character and one record at a time."""

import json
import math
import re
from dataclasses import dataclass

import numpy as np

from tests.support import read_rows

FIELDS = ("name", "latitude", "longitude", "hit", "score")
CHARSETS = ("UTF-8", "ISO-8859-1", "UTF-16LE")


def number(text):
    if text is not None and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    ):
        return float(text) if math.isfinite(float(text)) else None
    return None


def integer(text):
    if text is not None and re.fullmatch(r"[+-]?\d+", text, re.ASCII):
        return int(text) if -(2**31) <= int(text) < 2**31 else None
    return None


def metres(x1, y1, x2, y2):
    lon_term = (
        np.cos(np.radians(y1))
        * np.cos(np.radians(y2))
        * np.sin(np.radians(x2 - x1) / 2) ** 2
    )
    return (
        2
        * 6_371_000
        * np.arcsin(
            np.sqrt(np.minimum(np.sin(np.radians(y2 - y1) / 2) ** 2 + lon_term, 1))
        )
    )


def units(x1, y1, x2, y2):
    return np.sqrt((x2 - x1) ** 2 + (y2 - y1) ** 2)


def csv_values(line: str, separator: str = ";", quote: str = '"') -> list[str]:
    values, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == quote:
                state = "closed"
            else:
                values[-1] += character
        elif character == quote and state in ("start", "closed"):
            values[-1] += quote * (state == "closed")
            state = "quoted"
        elif character == separator:
            values.append("")
            state = "start"
        elif character != "\r":
            values[-1] += character
            state = "plain"
        elif state == "closed":
            state = "plain"
    return values


def json_objects(text: str) -> list[dict] | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        root = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    items = root if isinstance(root, list) else [root]
    return items if all(isinstance(item, dict) for item in items) else None


def scalar(value) -> str | None:
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else value if isinstance(value, str) else None
    )


def parse_hit_record(record: dict) -> dict:
    """Parse a hit record into typed values, coordinates and its first validation ``error``."""
    values = {
        name: number(record.get(name)) for name in ("latitude", "longitude", "score")
    }
    values.update(
        name=record.get("name"),
        hit=integer(record.get("hit")),
        x=values["longitude"],
        y=values["latitude"],
    )
    valid_point = (
        None not in (values["x"], values["y"])
        and abs(values["x"]) <= 180
        and abs(values["y"]) <= 90
    )
    errors = [
        name
        for name in ("hit", "score")
        if record.get(name) is not None and values[name] is None
    ]
    return {
        **values,
        "error": "position" if not valid_point else errors[0] if errors else None,
    }


def parse_survey_record(record: dict, spatial_reference: str | None) -> dict:
    """Parse a survey record into typed values, Web Mercator coordinates and an ``error`` flag."""
    has_xy = record.get("x") is not None and record.get("y") is not None
    x, y = (
        number(record.get(name))
        for name in (("x", "y") if has_xy else ("longitude", "latitude"))
    )
    values = {
        "stock": integer(record.get("stock")),
        "volume": number(record.get("volume")),
    }
    values |= {"z": number(record.get("z"))} if has_xy else {}
    is_invalid = None in (x, y) or any(
        record.get(name) is not None and values[name] is None for name in values
    )
    if not is_invalid and (spatial_reference == "Wgs84" or not has_xy):
        if not (is_invalid := abs(x) > 180 or abs(y) >= 90):
            x = 6_378_137 * math.radians(x)
            y = 6_378_137 * math.log(math.tan(math.pi / 4 + math.radians(y) / 2))
    return {
        "z": None,
        **values,
        "name": record.get("name"),
        "x": x,
        "y": y,
        "error": is_invalid,
    }


@dataclass
class Payload:
    """A queued file and its feed config, which is empty if the feed is unknown."""

    row: dict
    feed: dict

    fields, charsets = FIELDS, CHARSETS

    def __post_init__(self):
        self.id = self.row["payload_id"]
        self.names = self.feed.get("field_list", "").split(";")
        charset = self.feed.get("charset")
        self.text = (
            self.row["body"].decode(charset, "replace").removeprefix("﻿")
            if charset in self.charsets
            else None
        )
        self.texts = self._texts()
        self.readable = self.texts is not None and None not in self.texts
        self.records = [
            {**self._typed(raw_record), "origin_id": self.id, "record_no": record_no}
            for record_no, raw_record in enumerate(
                self.texts if self.readable else [], start=1
            )
        ]
        failures = {
            "unreadable": not self.readable,
            "header": set(self.names) - set(self.fields),
            "value": any(record["error"] for record in self.records),
        }
        self.reason = next(
            (reason for reason, failed in failures.items() if failed), None
        )

    def _typed(self, raw_record: dict) -> dict:
        return parse_hit_record(raw_record)

    def _texts(self) -> list[dict | None] | None:
        """Return each record's raw fields (None for a line with too few), or None if the file cannot be parsed."""
        if self.text is None or self.feed["file_type"] not in ("CSV", "JSON"):
            return None
        if not self.text.strip():
            return []
        if self.feed["file_type"] == "CSV":
            lines = [line for line in self.text.split("\n") if line.strip(" \r")][
                bool(self.feed["has_header"]) :
            ]
            return [
                dict(zip(self.names, row)) if len(row) >= len(self.names) else None
                for row in map(csv_values, lines)
            ]
        objects = json_objects(self.text)
        records = [
            {name: scalar(item.get(name)) for name in self.names}
            for item in objects or []
        ]
        return (
            None
            if objects is None or any(None in record.values() for record in records)
            else records
        )


class SurveyPayload(Payload):
    """A queued file of survey readings."""

    fields = ("x", "y", "z", "latitude", "longitude", "name", "stock", "volume")
    charsets = (
        *CHARSETS,
        "Shift_JIS",
        "GBK",
        "EUC-KR",
        "UTF-32BE",
        "UTF-32LE",
        "windows-1252",
    )

    def _typed(self, raw_record: dict) -> dict:
        return parse_survey_record(raw_record, self.feed["spatial_reference"])


def read_payload_queue(
    data_dir: str, prefix: str = "", payload_cls: type[Payload] = Payload
) -> list[Payload]:
    feeds = {feed["feed_id"]: feed for feed in read_rows(data_dir, f"{prefix}feeds")}
    rows = {row["payload_id"]: row for row in read_rows(data_dir, f"{prefix}payloads")}
    return [
        payload_cls(row, feeds.get(row["feed_id"], {}))
        for _, row in sorted(rows.items())
    ]


class ReferenceLayer:
    """An in-memory feature layer that matches each record with a full scan."""

    def __init__(self, rows: list[dict], radius: float, distance=metres):
        self.radius, self.distance = radius, distance
        self.features = []
        self.located = []
        self.points = np.empty((0, 2))
        for row in sorted(rows, key=lambda row: row["oid"]):
            point = row["geom"] or dict.fromkeys("xyz")
            self._append(
                {
                    **row,
                    **point,
                    "origin": "stored",
                    "origin_id": row["oid"],
                    "record_no": 0,
                }
            )

    def nearest(self, record: dict) -> dict | None:
        distances = self.distance(record["x"], record["y"], *self.points.T)
        in_range = np.flatnonzero(distances <= self.radius)
        return (
            self.located[in_range[np.rint(distances[in_range] * 1000).argmin()]]
            if len(in_range)
            else None
        )

    def load(self, records: list[dict], operation: str, updates: list[str]) -> bool:
        """Apply the records of one payload or upload. Return False if the batch is rejected."""
        if (
            operation != "ADD"
            and updates
            and all(entry[0] in "+-" for entry in updates)
        ):
            records = summed(records, [entry[1:] for entry in updates])
        if operation == "EDIT" and not all(map(self.nearest, records)):
            return False
        for record in records:
            feature = None if operation == "ADD" else self.nearest(record)
            if feature:
                update(feature, record, updates)
                feature.setdefault("matched_by", set()).add(record.get("origin_id"))
            else:
                self._append(
                    {
                        **record,
                        "origin": "new",
                        "oid": self.features[-1]["oid"] + 1 if self.features else 1,
                    }
                )
        return True

    def rows(self, *columns: str) -> list[dict]:
        return [
            {name: feature.get(name) for name in columns} for feature in self.features
        ]

    def _append(self, feature: dict) -> None:
        self.features.append(feature := {**feature, "updates": 0})
        x, y = (
            math.nan if coord is None else coord
            for coord in (feature["x"], feature["y"])
        )
        if (
            (abs(x) <= 180 and abs(y) <= 90)
            if self.distance is metres
            else math.isfinite(x) and math.isfinite(y)
        ):
            self.located.append(feature)
            self.points = np.vstack([self.points, (x, y)])


def summed(records: list[dict], fields: list[str]) -> list[dict]:
    groups = {}
    for record in records:
        groups.setdefault((record["x"], record["y"]), []).append(record)
    return [
        {
            **group[-1],
            "record_no": group[0]["record_no"],
            **{name: total(row[name] for row in group) for name in fields},
        }
        for group in groups.values()
    ]


def total(values):
    non_null = [value for value in values if value is not None]
    return sum(non_null) if non_null else None


def update(feature: dict, record: dict, updates: list[str]) -> None:
    feature["updates"] += 1
    for entry in updates:
        name = entry.lstrip("+-")
        if record[name] is None:
            continue
        if feature[name] is None or entry == name:
            feature[name] = record[name]
        else:
            feature[name] += record[name] if entry[0] == "+" else -record[name]


def feed_rule(payload: Payload) -> tuple[str, list[str]] | None:
    """Return the operation and update entries of a payload's feed, or None if they are invalid."""
    operation = payload.feed["operation"]
    update_list = payload.feed["update_list"]
    entries = update_list.split(";") if update_list else list(set(payload.names))
    names = [re.sub("^[+-]", "", entry) for entry in entries]
    is_valid = (
        len(set(names)) == len(names)
        and set(names) <= set(payload.names)
        and not {"+name", "-name"} & set(entries)
    )
    return (
        (operation, entries)
        if is_valid and operation in ("ADD", "EDIT", "ADD OR EDIT")
        else None
    )


def reference_places(
    data_dir: str,
    payloads: list[Payload],
    rule: tuple[str, list[str]] | None,
    radius: float = 10,
) -> ReferenceLayer:
    """Return the places layer after loading the valid payloads with ``rule``, or with each feed's rule if None."""
    layer = ReferenceLayer(read_rows(data_dir, "places"), radius)
    for payload in payloads:
        if payload.reason is None and (effective_rule := rule or feed_rule(payload)):
            layer.load(payload.records, *effective_rule)
    return layer


def reference_connected_components(
    points: np.ndarray, radius: float, distance=metres
) -> list[int]:
    """Label each point with the lowest index in its connected component."""
    labels = np.full(len(points), -1)
    for start in range(len(points)):
        frontier = [start] if labels[start] < 0 else []
        while frontier:
            neighbours = np.flatnonzero(
                (distance(*points[frontier.pop()], *points.T) <= radius) & (labels < 0)
            )
            labels[neighbours] = start
            frontier.extend(neighbours)
    return labels.tolist()


def reference_spaced_points(
    points: np.ndarray, radius: float | np.ndarray, distance
) -> list[int]:
    """Return the indices of points with no previously selected point within ``radius`` (scalar or per point)."""
    selected_indices = []
    selected_points = np.empty_like(points, float)
    for i, (point, point_radius) in enumerate(
        zip(points, np.broadcast_to(radius, len(points)))
    ):
        if not (
            distance(*point, *selected_points[: len(selected_indices)].T)
            <= point_radius
        ).any():
            selected_points[len(selected_indices)] = point
            selected_indices.append(i)
    return selected_indices


def read_valid_uploads(data_dir: str) -> dict[int, list[dict]]:
    """Return each upload's parsed hit records in order, skipping uploads with any invalid record."""
    uploads = {}
    for row in sorted(read_rows(data_dir, "hit_records"), key=lambda row: row["seq"]):
        uploads.setdefault(row["upload_id"], []).append(
            {**row, **parse_hit_record(row), "origin_id": row["seq"], "record_no": 0}
        )
    return {
        key: records
        for key, records in uploads.items()
        if not any(record["error"] for record in records)
    }
