"""The CSV import, the enrichment of the export and the update of a loaded star schema."""

import csv
import datetime
import decimal
import io
import os

import pytest
from pyspark.sql import functions as F

from playlens.plans.schema_sync import  sync_star_schema_job
from playlens.session import work_path
from playlens.sources.catalog_csv import FIELDS, NULL_TEXTS, import_catalog_csv, parse_records
from playlens.sources.tables import CATALOG_CSV_SCHEMA, read_table

NAMES = [f.name for f in FIELDS]


def _record(**values):
    """A made-up record: the given texts as they stand in the file, other fields empty."""
    return ",".join(values.get(n, "") for n in NAMES)


def _parse(spark, *records):
    rows = parse_records(spark.createDataFrame(list(enumerate(records)), CATALOG_CSV_SCHEMA)).collect()
    return {r["record_no"]: r for r in rows}


def test_fields_are_unwrapped_and_typed(spark):
    row = _parse(spark, _record(
        app_id=" 7.00 ", name='"a ""b"",\nc"', release_date="2018-10-21", price="-1.5", peak_ccu="-3", user_score="NaN",
        developers="N/A", publishers=" NA", genres='""', release_year="2018.0", website='"' + "x," * 50_000 + '"'))[0]
    assert not row["damaged"]
    assert (row["app_id"], row["name"], row["price"], row["peak_ccu"]) == (7, 'a "b",\nc', -1.5, -3)
    assert row["release_date"] == datetime.date(2018, 10, 21) and row["release_year"] == 2018
    assert (row["user_score"], row["developers"], row["publishers"], row["genres"]) == (None, None, " NA", None)
    assert len(row["website"]) == 100_000


@pytest.mark.parametrize("text", ["2018-02-30", "2018-1-1", "21 Oct, 2018", " 2018-10-21", ""])
def test_other_dates_are_null(spark, text):
    row = _parse(spark, _record(app_id="1", release_date=f'"{text}"'))[0]
    assert row["release_date"] is None and not row["damaged"]


@pytest.mark.parametrize("record", [
    None, "", "1,2", _record(name="no id"), _record(app_id="1") + ",", _record(app_id="1", name='a"b'),
    _record(app_id="1", name='"a'), _record(app_id="1", name="a\nb"), _record(app_id="1") + "\n",
    _record(app_id="1.5"), _record(app_id="x"), _record(app_id="1", price="1e3"), _record(app_id="1", price="9" * 400),
    _record(app_id="1", user_score="3000000000"), _record(app_id="9" * 20), _record(app_id="1", price="1."),
])
def test_damaged_records(spark, record):
    assert _parse(spark, record)[0]["damaged"]


def test_headers_give_no_row_and_damaged_records_are_written_apart(spark):
    records = spark.createDataFrame([(1, ",".join(NAMES)), (2, _record(app_id="5")), (3, "torn"), (4, _record(app_id="5"))],
                                    CATALOG_CSV_SCHEMA)
    path = work_path(spark, "csv_test")
    assert sorted(r["record_no"] for r in import_catalog_csv(records, path).collect()) == [2, 4]
    assert [tuple(r) for r in spark.read.parquet(f"{path}/quarantine").collect()] == [(3, "torn")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_texts_agree_with_a_csv_reader(spark, data_dir, scale):
    records = read_table(spark, os.path.join(data_dir, scale), "catalog_csv")
    texts = [f.name for f in FIELDS if f.dataType.simpleString() == "string"]
    good = parse_records(records).where("NOT damaged").collect()
    assert good
    for row in good:
        fields = next(csv.reader(io.StringIO(row["record"], newline=""), strict=True))
        assert len(fields) == len(NAMES)
        for name in texts:
            text = fields[NAMES.index(name)]
            assert row[name] == (None if text in NULL_TEXTS else text)


def test_records_are_parsed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    records = spark.createDataFrame([(k, _record(app_id=str(k))) for k in range(20)] + [(20, "torn"), (21, ",".join(NAMES))], CATALOG_CSV_SCHEMA)
    records = records.withColumn("record", F.udf(counted, "string").asNondeterministic()("record"))
    assert import_catalog_csv(records, work_path(spark, "csv_test")).count() == 20
    assert read.value == 22
