"""Rejects, name binding, interval counts and the keyed message table against plain Python."""

import pyarrow.parquet as pq
import pytest

import brute
from mailsift.plans import lines, streams
from mailsift.sources.tables import table_path


def _lines(folder):
    return pq.read_table(table_path(folder, "mail_lines")).to_pylist()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_reject_bad_input(spark, which, request):
    folder = request.getfixturevalue(which)
    want = []
    for r in brute.first_deliveries(_lines(folder)):
        dec = brute.decode_line(r["value"])
        if dec is None:
            want.append((r["line_id"], None, "bad_line", r["value"]))
            continue
        for pos, (_, fields) in enumerate(dec):
            if fields is None:
                want.append((r["line_id"], pos, "null_record", None))
            elif len(fields) != 3:
                want.append((r["line_id"], pos, "field_count", None))
    got = [(r.line_id, r.pos, r.reason, r.value) for r in lines.reject_bad_input(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_read_json_records_by_name(spark, which, request):
    folder = request.getfixturevalue(which)
    want = []
    for r in _lines(folder):
        dec = brute.decode_line(r["value"])
        for pos, (_, fields) in enumerate(dec or []):
            if fields is None:
                continue
            f = dict(fields)
            want.append((r["line_id"], pos, f.get("feature0"), f.get("feature1"), f.get("feature2")))
    got = [tuple(r) for r in lines.read_json_records(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_micro_batch_summary(spark, which, request):
    folder = request.getfixturevalue(which)
    want = {}
    for r in _lines(folder):
        key = brute.interval_start(r["arrived_at"]).replace(tzinfo=None)
        c = want.setdefault(key, [0, 0, 0, 0])
        c[0] += 1
        dec = brute.decode_line(r["value"])
        if dec is None:
            c[1] += 1
            continue
        for _, fields in dec:
            if fields is not None and len(fields) == 3:
                c[2] += 1
            else:
                c[3] += 1
    got = {r.batch_start: [r.lines, r.bad_lines, r.records, r.rejected_records]
           for r in streams.micro_batch_summary(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_land_messages_upsert(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = _lines(folder)
    deliveries, last = {}, {}
    for r in rows:
        deliveries[r["line_id"]] = deliveries.get(r["line_id"], 0) + 1
        last[r["line_id"]] = max(last.get(r["line_id"], r["arrived_at"]), r["arrived_at"])
    want = []
    for r in brute.first_deliveries(rows):
        dec = brute.decode_line(r["value"])
        for pos, (_, fields) in enumerate(dec or []):
            if fields is not None and len(fields) == 3:
                want.append((r["line_id"], pos, r["feed"], fields[0][1], fields[1][1], fields[2][1],
                             r["arrived_at"].replace(tzinfo=None), last[r["line_id"]].replace(tzinfo=None),
                             deliveries[r["line_id"]]))
    got = [tuple(r) for r in streams.land_messages_upsert(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
