"""Strict JSON payloads, positions over many partitions, and quarantine across retries."""

import json
import os

from pyspark.sql import functions as F

from vitrine.functions import json as J
from vitrine.sources.messages import ENVELOPE, ENVELOPE_DDL

# Payloads made up for the test; the broken ones are broken on purpose.
OBJECTS = ['{"a": 1}', "{}", '{"a": NaN}', ' {"a": {"b": [1, 2]}} ']
OTHERS = ["", "  ", "null", "[]", "5", '"x"', '{"a": 1} junk', "{'a': 1}", '{"a": 1}] junk', '{"a": 1}, {"a": 2}', '{"a": 1', None]


def test_only_whole_json_objects_parse(spark):
    rows = spark.createDataFrame([(t,) for t in OBJECTS + OTHERS], "text string")
    parsed = rows.select("text", J.parse_object("text", ["a"]).alias("p"))
    good = {r.text for r in parsed.filter(J.parsed_ok("text", F.col("p"))).collect()}
    assert good == set(OBJECTS)


def brand_messages(spark, brands, first=0):
    rows = [(None, bytearray(json.dumps({"brandID": i, "brand_name": n}).encode()), "brand", 0, first + k, None, 0) for k, (i, n) in enumerate(brands)]
    return spark.createDataFrame(rows, ENVELOPE_DDL).withColumn("timestamp", F.timestamp_seconds("offset")).select(*ENVELOPE)
