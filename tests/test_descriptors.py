"""Canonical JSON, release descriptors and request-body validation."""

import json

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from buildledger.functions.canonical import canonical_text, js_number
from buildledger.functions.descriptors import release_descriptor
from buildledger.operators.requests import canonical_descriptors, descriptor_conformance, parse_requests

REQ_SCHEMA = "seq BIGINT, received_at TIMESTAMP, sent_at TIMESTAMP, body STRING, signer_key_id STRING"


def requests_df(spark, bodies):
    import datetime
    t = datetime.datetime(2026, 3, 1, 12, 0, 0)
    return spark.createDataFrame([(i + 1, t, t, b, None) for i, b in enumerate(bodies)], REQ_SCHEMA)


def test_js_numbers():
    cases = {5.0: "5", 1200.0: "1200", 1e21: "1e+21", 1e20: "100000000000000000000", 1e-7: "1e-7",
             0.000001: "0.000001", -0.0: "0", 123.456: "123.456", 9007199254740993.0: "9007199254740992"}
    for value, text in cases.items():
        assert js_number(value) == text


def test_canonical_rules():
    assert canonical_text('{"b":1, "a":[3,1,{"z":null,"y":"\\u001F"}]}') == '{"a":[3,1,{"y":"\\u001f","z":null}],"b":1}'
    assert canonical_text('{"a":1,"a":2}') == '{"a":2}'
    assert canonical_text('{"n":5e0,"m":1e3,"k":1200.0}') == '{"k":1200,"m":1000,"n":5}'
    # UTF-16 code-unit order puts U+1F600 (D83D DE00) before U+FFFF; UTF-8 byte order would not.
    assert canonical_text('{"\\uffff":3,"😀":2,"é":1}') == '{"é":1,"😀":2,"\uffff":3}'
    assert canonical_text("NaN") is None and canonical_text('{"a":') is None


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=8)


@settings(max_examples=200, deadline=None)
@given(json_values)
def test_canonicalising_twice_changes_nothing(value):
    once = canonical_text(json.dumps(value))
    assert canonical_text(once) == once
    assert canonical_text(json.dumps(value, indent=2, sort_keys=False)) == once


def test_release_descriptor_escapes_and_zero_total(spark):
    df = spark.createDataFrame([("B-1", 3, None), ('B"\\\x1fé', 1, 9007199254740993)],
                               "bundle_id STRING, artifact_count BIGINT, total_bytes BIGINT")
    got = [r[0] for r in df.select(release_descriptor(F.col("bundle_id"), F.col("artifact_count"),
                                                      F.col("total_bytes"))).collect()]
    assert got[0] == '{"artifact_count":3,"bundle_id":"B-1","total_bytes":0}'
    assert got[1] == '{"artifact_count":1,"bundle_id":"B\\"\\\\\\u001fé","total_bytes":9007199254740993}'


def test_validation_order_and_token_unescaping(spark):
    # Request bodies made up for the test.
    bodies = [
        "{}",
        '{"request_token":"t","signature":"s"}',
        '{"request_token":"t","descriptor":"d"}',
        '{"request_token":"","signature":"s","descriptor":"d"}',
        '{"request_token":5,"signature":"s","descriptor":"d"}',
        '{"request_token":"t","signature":"s","descriptor":null}',
        '{"request_token":"t\\u00e9","signature":"s","descriptor":""}',
        '{"request_token":"  ","signature":"s","descriptor":7}',
        '[1,2]', '', '{"request_token":"t"',
        '{"request_token":"a","request_token":"b","signature":"s","descriptor":{}}',
    ]
    rows = parse_requests(requests_df(spark, bodies)).orderBy("seq").select("request_token", "error").collect()
    assert [tuple(r) for r in rows] == [
        (None, "MISSING_REQUEST_TOKEN"), ("t", "MISSING_DESCRIPTOR"), ("t", "MISSING_SIGNATURE"),
        ("", "MISSING_REQUEST_TOKEN"), (None, "MISSING_REQUEST_TOKEN"), ("t", "MISSING_DESCRIPTOR"),
        ("té", None), ("  ", None), (None, "MALFORMED_BODY"), (None, "MALFORMED_BODY"),
        (None, "MALFORMED_BODY"), ("b", None)]


def test_canonical_descriptors_and_conformance(spark):
    text = '{"artifact_count":1,"bundle_id":"B","total_bytes":2}'
    bodies = [
        json.dumps({"request_token": "t", "signature": "s", "descriptor": text + "\n"}),
        json.dumps({"request_token": "t", "signature": "s", "descriptor": text}),
        '{"request_token":"t","signature":"s","descriptor":{"total_bytes":2e0, "bundle_id":"B","artifact_count":1.0}}',
        '{"request_token":"t","signature":"s","descriptor":"not json"}',
        '{"request_token":"t","signature":"s","descriptor":{"bundle_id":"B","artifact_count":1.5,"total_bytes":2}}',
    ]
    df = parse_requests(requests_df(spark, bodies))
    canon = {r["seq"]: r["canonical"] for r in canonical_descriptors(df).collect()}
    assert canon == {1: text + "\n", 2: text, 3: text, 4: "not json",
                     5: '{"artifact_count":1.5,"bundle_id":"B","total_bytes":2}'}
    conf = {r["seq"]: tuple(r)[1:] for r in descriptor_conformance(df).collect()}
    assert conf[1] == ("string", True, False, True)
    assert conf[2] == ("string", True, True, True)
    assert conf[3] == ("object", True, None, True)
    assert conf[4] == ("string", False, False, False)
    assert conf[5] == ("object", True, None, False)


objects = st.dictionaries(st.text(max_size=4), json_values, min_size=0, max_size=4)


@settings(max_examples=8, deadline=None)
@given(st.lists(objects, min_size=1, max_size=20))
def test_structured_descriptors_through_spark_equal_direct_canonical_form(spark, descriptors):
    bodies = [json.dumps({"request_token": "t", "signature": "s", "descriptor": d}) for d in descriptors]
    got = {r["seq"]: r["canonical"] for r in canonical_descriptors(parse_requests(requests_df(spark, bodies))).collect()}
    assert got == {i + 1: canonical_text(json.dumps(d)) for i, d in enumerate(descriptors)}


def test_common_and_odd_descriptors_get_the_same_canonical_text(spark):
    texts = ['{"b":1,"a":"x"}', '{"b":{"d":[1,{"f":true,"e":null}],"c":-5},"a":"1.5e3 -0"}', '{"":0,"B":1,"a":2,"10":3,"9":4}', "[]", "{}", "7", "true",
             '{"n":999999999999999}', '{"n":9007199254740993}', '{"n":123456789012345678901234567890}', '{"n":-0}', '{"n":-0.0}', '{"n":1.50}',
             '{"n":1.0}', '{"n":1E3}', '{"n":1e-7}', '{"n":0.1}', '{"q":"say \\"1.5\\"","p":1}', '{"s":"a\\\\"}', '{"s":"\\u001F"}', '{"s":"\\u0041"}',
             '{"s":"\\/"}', '{"s":"\u007f"}', '{"é":1,"e":2}', '{"\uffff":3,"😀":2,"a":1}', '{"a":1,"b":2,"a":3}', ' { "b" : [ 1 , 2 ] , "a" : 1 } ']
    bodies = ['{"request_token":"t","signature":"s","descriptor":%s}' % text for text in texts]
    got = {r["seq"]: r["canonical"] for r in canonical_descriptors(parse_requests(requests_df(spark, bodies))).collect()}
    assert got == {i + 1: canonical_text(text) for i, text in enumerate(texts)}


def test_a_filter_does_not_parse_bodies_again(spark):
    log = spark.createDataFrame([(1, '{"request_token":"t","signature":"s","descriptor":"d"}'), (2, "[1]")], "seq BIGINT, body STRING")
    parsed = parse_requests(log)
    valid = parsed.filter("error IS NULL AND request_token != ''")

    def parses(rows):
        return rows._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")

    assert 0 < parses(valid) <= parses(parsed)
    assert [r["seq"] for r in valid.collect()] == [1]
