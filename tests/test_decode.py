"""Envelope decoding against a row-by-row Python decoder on real lines."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import decode_line
from mailsift.operators import decode as D
from mailsift.plans import lines as L
from mailsift.sources.tables import table_path


def _lines(folder):
    t = pq.read_table(table_path(folder, "mail_lines")).to_pylist()
    return t


@pytest.mark.parametrize("which", ["small", "odd"])
def test_explode_records_matches_python(spark, which, request):
    folder = request.getfixturevalue(which)
    got = {}
    df = L.explode_records(spark, folder).select("line_id", "pos", "entry_key", F.map_entries("fields").alias("f"))
    for r in df.collect():
        got.setdefault(r.line_id, set()).add((r.pos, r.entry_key, None if r.f is None else tuple(tuple(e) for e in r.f)))
    want = {}
    for row in _lines(folder):
        dec = decode_line(row["value"])
        if not dec:
            continue
        s = want.setdefault(row["line_id"], set())
        for pos, (k, fields) in enumerate(dec):
            s.add((pos, k, None if fields is None else tuple(fields)))
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_parse_envelopes_matches_python(spark, which, request):
    folder = request.getfixturevalue(which)
    got = sorted((r.line_id, r.parsed, r.entries) for r in L.parse_envelopes(spark, folder).collect())
    want = []
    for row in _lines(folder):
        dec = decode_line(row["value"])
        want.append((row["line_id"], dec is not None, None if dec is None else len(dec)))
    assert got == sorted(want)


def test_small_fixture_lines(spark):
    # Made-up envelopes covering each decoding rule.
    rows = [
        (1, '{"1":{"feature0":"s1","feature1":"m1","feature2":"ham"},"0":{"feature0":"s0","feature1":"m0","feature2":"spam"}}'),
        (2, '{"0":{"z":"a","y":5,"x":null}}'),
        (3, '{}'),
        (4, '{bad'),
        (5, '[1]'),
        (6, '{"0":{"a":"x","b":"y","c":"z"},"1":"q"}'),
        (7, '{"0":{"a":"x","b":"y"}}'),
        (8, '{"0":null}'),
        (9, '{"0":{"a":"1"},"0":{"a":"2","b":"3","c":"4"}}'),
        (10, ''),
        (11, '{"0":{"a":"1","b":"2","a":"3"}}'),
    ]
    df = spark.createDataFrame(rows, "line_id long, value string")
    bound = sorted(tuple(r) for r in D.bind_fields(D.explode_records(df), "line_id", "pos").collect())
    assert bound == [(1, 0, "s1", "m1", "ham"), (1, 1, "s0", "m0", "spam"), (2, 0, "a", "5", None),
                     (9, 0, "2", "3", "4")]
    parsed = {r.line_id: (r.parsed, r.entries) for r in
              D.parse_envelopes(df.withColumn("arrived_at", df.line_id.cast("timestamp"))).collect()}
    assert parsed[3] == (True, 0) and parsed[4] == (False, None) and parsed[6] == (False, None)
    assert parsed[8] == (True, 1) and parsed[9] == (True, 1) and parsed[10] == (False, None)
    fields11 = D.explode_records(df).where("line_id = 11").select(F.map_entries("fields").alias("f")).first().f
    assert [tuple(e) for e in fields11] == [("a", "3"), ("b", "2")]


# Made-up values: numbers in every form that JSON allows, and forms that it doesn't.
NUMBERS = ["1.50", "1e5", "-0", "-0.0E+07", "12345678901234567890123", "0.1000", "01", "1.", ".5", "+1", "--1", "1 2", "1x", "- 1", "0x1", "NaN",
           '{"b":2.50,"c":[1.0, "1.0",{"d":-1e-2 }]}', "[1.10 ,2]", '"1.50"', '"x: 1.50, \\"y\\": 2.0}"', '"\\\\", "g": 7.0', "true"]


def test_numbers_stay_as_written(spark):
    rows = [(i, '{"0": {"a": %s, "z": 3.0\n}}' % number) for i, number in enumerate(NUMBERS)]
    rows += [(100, '{1: {"a": 2}}'), (101, '{"0": 5}'), (102, '{"0": {"a": "cut 5, 6]'), (103, "7"), (104, '{"0": {1.0: 2}}'),
             (105, '{"0": {"a": "\\\n5,"b":1}}'), (106, '{"0": {"a": "%s", "b": 1.0}}' % ("\\u00e9" * 50_000))]
    table = spark.createDataFrame(rows, "line_id long, value string")
    found = {r.line_id: [tuple(e) for e in r.f] for r in
             D.explode_records(table).select("line_id", F.map_entries("fields").alias("f")).collect()}
    want = {i: decoded[0][1] for i, decoded in ((i, decode_line(value)) for i, value in rows) if decoded}
    assert found == want and found[0] == [("a", "1.50"), ("z", "3.0")] and len(want) == 13
