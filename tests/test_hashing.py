"""Record hashes and canonical JSON on hand-written records."""

import hashlib
import json

from pyspark.sql import functions as F

from civicflow.functions.hashing import json_md5
from civicflow.functions.jsonx import canonical_json, flat_record_hash, nested_record_hash, normalized_json_text

ROW1 = '{"case_number":"M001","address":"1 Main St","filing_date":"2024-01-15","reason":"Non-payment","district":"3"}'
ROW1_SHA = "88a2f785de3c037fa8dfd14f99811013673e67a8e719c2d05643f38b111addd3"


def test_landing_hash_vector_and_laws(spark):
    variants = [ROW1,
                '{"District":"3","REASON":"Non-payment","filing_date":"2024-01-15","Address":" 1 Main St\\t","case_number":"M001"}',
                '{"case_number":"M001","address":"1 Main St\\u00a0","filing_date":"2024-01-15","reason":"Non-payment","district":"3"}']
    df = spark.createDataFrame([(v,) for v in variants], "data string")
    hashes = [r[0] for r in df.select(flat_record_hash("data")).collect()]
    assert hashes == [ROW1_SHA] * 3


def test_landing_hash_keeps_nulls_and_unicode(spark):
    text = '{"b":null,"a":"  café "}'
    expected = hashlib.sha256('{"a":"café","b":null}'.encode()).hexdigest()
    df = spark.createDataFrame([(text,)], "data string")
    assert df.select(flat_record_hash("data")).first()[0] == expected
    assert df.select(nested_record_hash("data")).first()[0] == expected


def test_nested_hash_normalises_every_depth():
    a = '{"Loc":{"Lat":37.5,"lon":-122.1},"media":[" x ","y"],"id":" 7 "}'
    b = '{"id":"7","media":["x","y"],"loc":{"lon":-122.1,"lat":37.5}}'
    assert normalized_json_text(a) == normalized_json_text(b)
    assert normalized_json_text("not json") is None


def test_staging_fingerprint_vectors(spark):
    rows = [("1 Main St", "M001", 3, "2024-01-15", "Non-payment"), ("2 Oak St", "M002", None, None, "")]
    df = spark.createDataFrame(rows, "address string, case_number string, district int, d string, reason string")
    df = df.withColumn("filing_date", F.to_date("d"))
    got = [r[0] for r in df.select(json_md5(address="address", case_number="case_number", district="district",
                                            filing_date="filing_date", reason="reason")).collect()]
    assert got == ["fb0b49d603cf9a8b398f4aa602f6a520", "ee06bef611a220633ed9c3be8c0ec188"]


def test_canonical_json_laws(spark):
    texts = ['{"b":[2,{"z":1,"y":"\\u00e9"}],"a":null,"c":1.50}', '{"c":1.5,"a":null,"b":[2,{"y":"é","z":1}]}']
    df = spark.createDataFrame([(t,) for t in texts], "data string")
    out = [r[0] for r in df.select(canonical_json("data")).collect()]
    assert out[0] == out[1] == '{"a":null,"b":[2,{"y":"é","z":1}],"c":1.5}'
    assert json.loads(out[0]) == json.loads(texts[0])
    again = spark.createDataFrame([(out[0],)], "data string").select(canonical_json("data")).first()[0]
    assert again == out[0]
