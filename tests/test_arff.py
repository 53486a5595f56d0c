"""ARFF reading: header to schema, nominal and numeric values, missing values."""

from __future__ import annotations

import os
import tempfile

from quarry.plans.colours import ARFF_ROUND_TRIP_SQL, arff_round_trip
from quarry.sources.arff import read_arff, write_arff
from tests.compare import assert_same_rows


def test_read_arff(spark):
    folder = tempfile.mkdtemp(prefix="arff-", dir="/tmp")
    # A made-up dataset for the test.
    text = """% comment line
@relation shifts
@attribute seismic {a,b,c,d}
@attribute 'shift' {W,N}
@attribute genergy numeric
@attribute class {0,1}
@data
a,N,15180,0
@x,'N, or W' ,1,0
b, W ,?,1
% trailing comment
d,N,3.5,0
"""
    with open(os.path.join(folder, "shifts.arff"), "w") as fh:
        fh.write(text)
    df = read_arff(spark, folder)
    assert [f.name for f in df.schema.fields] == ["seismic", "shift", "genergy", "class"]
    assert dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)["genergy"] == "double"
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("@x", "N, or W", 1.0, "0"), ("a", "N", 15180.0, "0"), ("b", "W", None, "1"), ("d", "N", 3.5, "0")]


def test_colours_come_back(spark, sf, duck, tmp_path):
    assert_same_rows(arff_round_trip(spark, sf, f"{tmp_path}/colours"), duck, ARFF_ROUND_TRIP_SQL)


def test_odd_text_comes_back(spark, tmp_path):
    # Labels made up for the test.
    texts = [None, "", "?", " ? ", " a ", "it's", '"b"', "\\", "\\\\'", "\\n", "a\nb\r", "x,y", "%", "{z}", "été", "\x01c\t", "'", "l" * 50_000 + "'"]
    rows = [(2**53 + i, i / 3 if i else None, text, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "`the id` long, `it's` double, label string, note string").repartition(4)
    write_arff(df, f"{tmp_path}/odd", "odd", ["label"])
    back = read_arff(spark, f"{tmp_path}/odd")
    assert back.schema == df.schema and sorted(map(tuple, back.collect())) == rows


def test_gpx_round_trip_keeps_order_and_decimals(spark):
    import tempfile
    import quarry.sources.gpx as gpx
    out = tempfile.mkdtemp(prefix="gpx-", dir="/tmp") + "/tracks"
    pts = spark.createDataFrame([(7, i, 49.0 + i * 1e-5, -123.0 - i * 2e-5) for i in range(25)],
                                "track_id long, seq long, lat double, lon double")
    gpx.write_gpx(pts, out, digits=7)
    back = gpx.read_gpx(spark, out).orderBy("position").collect()
    assert [round(r.lat, 7) for r in back] == [round(49.0 + i * 1e-5, 7) for i in range(25)]
    assert [round(r.lon, 7) for r in back] == [round(-123.0 - i * 2e-5, 7) for i in range(25)]


def test_gpx_round_trip_with_times(spark):
    import datetime as dt
    import tempfile
    import quarry.sources.gpx as gpx
    out = tempfile.mkdtemp(prefix="gpx-", dir="/tmp") + "/timed"
    base = dt.datetime(2023, 5, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(3, i, 10.0 + i * 1e-9, 20.0, base + dt.timedelta(seconds=2 * i, milliseconds=400)) for i in range(5)]
    pts = spark.createDataFrame(rows, "track_id long, seq long, lat double, lon double, time timestamp")
    gpx.write_gpx(pts, out, digits=10, time_col="time")
    back = gpx.read_gpx(spark, out).orderBy("position").collect()
    assert [round(r.lat, 10) for r in back] == [round(10.0 + i * 1e-9, 10) for i in range(5)]
    got = [r.time.replace(tzinfo=None) if r.time.tzinfo is None else r.time.astimezone(dt.timezone.utc).replace(tzinfo=None)
           for r in back]
    # Times are written to whole seconds.
    assert got == [(base + dt.timedelta(seconds=2 * i)).replace(tzinfo=None) for i in range(5)]


def test_a_long_track_is_one_element(spark):
    import glob
    import tempfile
    import xml.etree.ElementTree as ET
    import quarry.sources.gpx as gpx
    out = tempfile.mkdtemp(prefix="gpx-", dir="/tmp") + "/long"
    pts = spark.range(250_000).selectExpr("cast(1 as long) AS track_id", "id AS seq", "id / 1e5 AS lat", "0D AS lon")
    gpx.write_gpx(pts, out, digits=5)
    files = glob.glob(out + "/track_id=1/part-*")
    root = ET.parse(files[0]).getroot()
    space = "{http://www.topografix.com/GPX/1/0}"
    points = root.findall(f"{space}trk/{space}trkseg/{space}trkpt")
    assert len(files) == 1 and len(root) == 1
    assert [p.get("lat") for p in points] == [f"{i / 1e5:.5f}" for i in range(250_000)]
