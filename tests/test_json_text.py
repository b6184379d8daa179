"""Property values as text, with numbers exactly as written, against Python's json module."""

import itertools
import json

import pytest
from pyspark.sql import functions as F

from layerlake.functions.json_text import typed_members
from layerlake.sources.raw import parse_features, with_properties

# Made-up Feature members for the test.
PROPERTIES = (
    r'{"A":1.50,"B":"x, \"y\": 3","C":12345678.9,"D":9007199254740993,"E":null,"F":true,"I":"12","J":-0.0,'
    r'"G":{"k":[1,2.50],"t":"[4]","SCORE":7.5}, "H" : 1e-05 ,"SCORE":"12","K":"{\"a\": 1}","L":"[x","{M":[false, "5"],'
    r'"N":"true","O":"\\","P":"\\\"7","coordinates":[1,2],"Q":5,"properties":{"A":9},"R":"a\nb é","S":1,"S":2.0,"":0}'
)
MEMBERS = {
    "type": '"Feature"',
    "properties": PROPERTIES,
    "id": "7",
    "geometry": '{"coordinates":[1.50,2, -3e1],"type":"Point"}',
}


def landed(spark, features):
    return spark.createDataFrame([(n, f) for n, f in enumerate(features)], "n int, feature string")


class Number(str):
    """A number's text, told apart from a string."""


def kind_and_text(value):
    if isinstance(value, Number):
        return "number", str(value)
    if isinstance(value, bool):
        return "boolean", str(value).lower()
    if isinstance(value, (dict, list)):
        return ("object" if isinstance(value, dict) else "array"), None
    return ("null", None) if value is None else ("string", value)


def test_members_in_any_order_match_python(spark):
    orders = list(itertools.permutations(MEMBERS))
    texts = ["{" + ", ".join(f'"{name}": {MEMBERS[name]}' for name in order) + "}" for order in orders]
    want = {k: kind_and_text(v) for k, v in json.loads(PROPERTIES, parse_int=Number, parse_float=Number).items()}
    parsed = parse_features(landed(spark, texts), failfast=True)
    rows = parsed.select("feature_id", "geometry_type", "coordinates", typed_members(F.col("members")).alias("m")).collect()
    assert len(rows) == len(orders)
    for row in rows:
        assert (row.feature_id, row.geometry_type) == (7, "Point")
        assert json.loads(row.coordinates) == [1.5, 2, -30]
        got = {m.name: (m.kind, None if m.kind in ("object", "array") else m.text) for m in row.m}
        assert got == want
        nested = {m.name: m.text for m in row.m if m.kind in ("object", "array")}
        assert nested["G"] == '{"k":[1,2.50],"t":"[4]","SCORE":7.5}'
        assert nested["{M"] == '[false,"5"]'


def test_missing_and_long_members(spark):
    long_text = 'say \\"1\\" ' * 20_000
    texts = ['{"id":1}', '{"properties":null,"id":"2"}', '{"properties":{},"id":3.5}', '{"properties":{"t":"%s"}}' % long_text]
    rows = with_properties(parse_features(landed(spark, texts))).orderBy("n").collect()
    assert [r.feature_id for r in rows] == [1, 2, None, None]
    assert [r.properties for r in rows[:3]] == [None, None, {}]
    assert rows[3].properties == {"t": long_text.replace("\\", "")}


@pytest.mark.parametrize("text", ['{"id":1', '{"properties":{"a":1.2.3}}', '{"id":01}'])
def test_malformed_text_fails_the_job(spark, text):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        parse_features(landed(spark, [text]), failfast=True).collect()
