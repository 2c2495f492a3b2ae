"""Trajectory JSON files load whole or not at all, in every valid layout."""

import json
import os

from tests.helpers import rows_of
from wayfold.sources.json_files import file_report, json_file_points, scan_json_files

# Made-up records and damaged files for the test.
RECORDS = [
    {"trajectory_id": 1, "vehicle_id": 2, "speed": 3, "trajectory": [{"location": [47.5, 8.5, 400], "timestamp": 10}, {"location": None}]},
    {"trajectory_id": None, "trajectory": [{"location": [47.25, 8.25], "timestamp": None}, {"location": [1.0]}]},
    {"trajectory_id": 1, "vehicle_id": 2, "speed": 3, "trajectory": [{"location": [47.5, 8.5], "timestamp": 10}]},
]
LINES = [json.dumps(r) for r in RECORDS]
FILES = {
    "array": json.dumps(RECORDS),
    "pretty": "\n " + json.dumps(RECORDS, indent=2) + "\r\n",
    "lines": "\n".join(LINES),
    "spaced_lines": "\r\n" + "\r\n \t\r\n".join(LINES) + "\n\n",
    "object": json.dumps(RECORDS[0], indent=1),
    "one_line": LINES[0] + "\n",
    "none": " [] ",
    "empty": "",
    "blank": " \n\t",
    "cut": json.dumps(RECORDS)[:-20],
    "cut_lines": "\n".join(LINES)[:-20],
    "two_in_a_line": LINES[0] + "," + LINES[1] + "\n" + LINES[2],
    "strings": json.dumps([RECORDS[0], {"trajectory_id": "1"}]),
    "array_lines": json.dumps(RECORDS) + "\n" + json.dumps(RECORDS),
    "scalar": "42",
}
LOADED = {"array": 3, "pretty": 3, "lines": 3, "spaced_lines": 3, "object": 1, "one_line": 1, "none": 0}


def test_layouts_give_the_same_points_and_damaged_files_none(spark, scratch):
    for name, text in FILES.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    with open(os.path.join(scratch, "latin"), "wb") as out:
        out.write(b'[{"trajectory_id": 1, "name": "\xe9"}]')
    scanned = scan_json_files(spark, scratch)
    report = {r.file: r for r in file_report(scanned).collect()}
    assert set(report) == {*FILES, "latin"}
    assert {f: r.n_records for f, r in report.items() if r.reason is None} == LOADED
    assert {f: r.reason for f, r in report.items() if r.reason} == {
        "latin": "not_utf8", "empty": "empty", "blank": "empty", "cut": "not_json", "cut_lines": "not_json",
        "two_in_a_line": "not_json", "scalar": "not_json", "strings": "bad_type", "array_lines": "bad_type",
    }
    points = {}
    for file, *row in rows_of(json_file_points(scanned)):
        points.setdefault(file, []).append(tuple(row))
    first, second = (1, 2, 0, 10, 47.5, 8.5), (None, None, 0, None, 47.25, 8.25)
    assert points["array"] == points["pretty"] == points["lines"] == points["spaced_lines"] == [second, first, first]
    assert points["object"] == points["one_line"] == [first]
    assert set(points) == {"array", "pretty", "lines", "spaced_lines", "object", "one_line"}
