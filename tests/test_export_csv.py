"""The raw export read from CSV files, with damaged records among good ones."""

import csv

from playlens.session import work_path
from playlens.sources.export_csv import import_export_csv, quarantined
from playlens.sources.tables import STORE_EXPORT_SCHEMA

NAMES = STORE_EXPORT_SCHEMA.names
TYPES = {f.name: f.dataType.simpleString() for f in STORE_EXPORT_SCHEMA}


def _record(app_id, **given):
    return [str(given.get(c, app_id if c == "app_id" else "" if TYPES[c] == "string" else 1)) for c in NAMES]


def test_damaged_records_leave_their_neighbours_whole(spark, tmp_path):
    text = ' first line\nsecond, "quoted" \\ line\r\n\tléger '
    good = [_record(10, name=text, about=text), _record(20, name="NA", price="NaN", genres="null"), _record(10, name=text, about=text), _record(30, price="1.5E8", peak_ccu="7.0")]
    # Deliberately damaged: fields missing or too many, text or too large a value for a number, no id.
    damaged = [_record(40)[:-1], [*_record(50), "more"], _record(60, price="Free"), _record(70, user_score=3_000_000_000), _record("")]
    for k, rows in enumerate([[good[0], damaged[0], good[1], damaged[1]], [damaged[2], good[2], damaged[3]], [good[3], damaged[4]], []]):
        with open(tmp_path / f"{k}.csv", "w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([NAMES, *rows])
    path = work_path(spark, "export_csv_test")
    found = import_export_csv(spark, f"file://{tmp_path}/*.csv", path)
    assert found.schema.simpleString() == STORE_EXPORT_SCHEMA.simpleString()
    rows = sorted(found.collect(), key=lambda r: r["app_id"])
    assert [r["app_id"] for r in rows] == [10, 10, 20, 30]
    assert [rows[0][c] for c in ("name", "about", "genres", "price")] == [text, text, None, 1.0] and rows[0] == rows[1]
    assert [rows[2][c] for c in ("name", "price", "genres")] == [None, None, None]
    assert (rows[3]["price"], rows[3]["peak_ccu"]) == (1.5e8, 7)
    apart = quarantined(spark, path).collect()
    assert sorted(r["file"][-5:] for r in apart) == ["0.csv", "0.csv", "1.csv", "1.csv", "2.csv"]
    assert {r["record"].split(",")[0] for r in apart} == {"40", "50", "60", "70", ""}
