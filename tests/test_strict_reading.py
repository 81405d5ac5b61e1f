"""Only whole, valid JSON counts, and markup inside comments doesn't. All texts are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from pitchside.functions.columns import parse_json
from pitchside.operators import live_pages, season_pages
from pitchside.session import allow_repeated_keys


@pytest.fixture(scope="module", autouse=True)
def repeated_keys(spark):
    allow_repeated_keys(spark)


def _values(spark, texts, expression):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", expression(F.col("t")).alias("v")).collect()
    return [r.v for r in sorted(rows)]


def test_json_is_valid_as_a_whole_or_not_at_all(spark):
    texts = ['{"a": 1}', ' {"a": [1, {}]} \n', '{"a": 1, "a": 2}', "1.5", '"x"', "[]", "{}", '{"a": 1}}', '{"a": 1} x', '{"a": 1', "", " ",
             "1, 2", "[1], [2", "[1]]", '{"a": "cut', '"a" "b"', '{"a": 1}, {"b": 2}', "nul"]
    for text, found in zip(texts, _values(spark, texts, lambda t: F.to_json(parse_json(t)))):
        try:
            assert json.loads(found) == json.loads(text), text
        except (TypeError, ValueError):
            assert found is None, text
            with pytest.raises(ValueError):
                json.loads(text)


def test_payload_is_one_object_literal(spark):
    payloads = {"{matchId: 1, matchId: 2}": 2, " {matchId: 3};\r\n": 3, "{'matchId': 4}": 4, "{matchId: 5}}} x": None, "{matchId: 6}; {}": None,
                "{matchId: 7": None, "{matchId: 7};;": None, '{"a": "x  y;", matchId: 8} ;  ': 8}
    scripts = [f'require.config.params["args"] = {p}' for p in payloads]
    found = _values(spark, scripts, lambda t: F.try_variant_get(live_pages.lenient_document(live_pages.payload_of(t)), "$.matchId", "int"))
    assert dict(zip(payloads, found)) == payloads


def test_commented_markup_is_ignored(spark):
    real = "<select id='seasons'><option value='/Seasons/2/x'>2014</option><!-- <option value='3'>no</option> --></select>"
    other = real.replace("2014", "1999")
    pages = [real, f"<!-- {other} -->{real}", f"<script>var x = '<!--';</script>{real}<!-- -->", f"<SCRIPT>{other}</SCRIPT >{real}", f"<!-- {real} -->", ""]
    found = _values(spark, pages, season_pages.dropdown_options)
    assert found == [["<option value='/Seasons/2/x'>2014"]] * 4 + [None, None]

    script = 'require.config.params["args"] = {matchId: %d};'
    pages = [f"<!-- <script>{script % 1}</script> --><script>{script % 2}</script>", f"<script>'<!--'</script><script>{script % 2}</script><!-- -->",
             f"<!-- <script>{script % 1}</script> -->"]
    assert _values(spark, pages, live_pages.marker_script) == [script % 2, script % 2, None]
