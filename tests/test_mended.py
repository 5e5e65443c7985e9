"""Strict decoding, long words in the stemmer, and saved models per folder."""

import pytest

from mailsift.functions.porter import stem
from mailsift.operators.decode import bind_fields, explode_records, parse_envelopes

# Made-up lines: deliberately broken JSON, and what a reader must make of it.
LINES = [("{}", 0), ('{"0": {"a": "b"}}', 1), (' {"0": null} ', 1), ('{"0": {"a": 1}} trailing', None), ("{}{}", None),
         ("{},{}", None), ("{}] junk", None), ("{'0': {'a': 'b'}}", None), ('{"0": {"a": NaN}}', None), ("", None),
         (" ", None), ("null", None), ("[1]", None), ("[]", None), ("42", None), ('{"0": {"a": "b"', None), (None, None)]


def test_only_one_whole_object_decodes(spark):
    lines = spark.createDataFrame([(i, None, text) for i, (text, _) in enumerate(LINES)],
                                  "line_id long, arrived_at timestamp, value string")
    got = {r.line_id: (r.parsed, r.entries) for r in parse_envelopes(lines).collect()}
    assert got == {i: (n is not None, n) for i, (_, n) in enumerate(LINES)}


def test_a_line_is_parsed_once(spark):
    lines = spark.createDataFrame([(1, "{}")], "line_id long, value string")
    plan = bind_fields(explode_records(lines), "line_id", "pos")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("word,want", [
    ("caresses", "caress"), ("ponies", "poni"), ("cats", "cat"), ("feed", "feed"), ("agreed", "agre"),
    ("plastered", "plaster"), ("motoring", "motor"), ("sing", "sing"), ("conflated", "conflat"), ("hopping", "hop"),
    ("falling", "fall"), ("filing", "file"), ("happy", "happi"), ("sky", "sky"), ("relational", "relat"),
    ("conditional", "condit"), ("rational", "ration"), ("digitizer", "digit"), ("triplicate", "triplic"),
    ("formative", "form"), ("goodness", "good"), ("revival", "reviv"), ("adjustable", "adjust"), ("adoption", "adopt"),
    ("probate", "probat"), ("rate", "rate"), ("cease", "ceas"), ("controll", "control"), ("roll", "roll")])
def test_published_stemming_examples(word, want):
    assert stem(word) == want


def test_a_long_run_of_y_stems():
    assert stem("y" * 30_000 + "ation").startswith("yyy")
