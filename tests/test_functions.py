"""Column functions: payload typing, merging, time text and the restamp rule."""

import datetime as dt
import json

from pyspark.sql import functions as F

from builders import LAB, VISIT, event, tables, write_tables
from carecall import queries as q
from carecall.functions import (
    merge_payloads,
    parse_payload,
)
from carecall.functions.payload import merged_text
from carecall.functions.time import strict_stamp_day
from carecall.operators.changes import update_event_payloads


def test_parse_payload_edges(spark):
    rows = [  # made-up payload texts
        ('{"a": {"value": "x"}, "b": {"value": 141}, "a": {"value": "y", "created": null}}',),
        ('{"a": {"value": null, "providedElsewhere": true}}',),
        ("{}",), ("[1, 2]",), ('"text"',), ('{"a": {"val',), (None,), ('{"a": 5}',),
    ]
    got = [r.m for r in spark.createDataFrame(rows, "t string").select(parse_payload("t").alias("m")).collect()]
    assert {k: v.value for k, v in got[0].items()} == {"a": "y", "b": "141"}
    assert got[1]["a"].value is None and got[1]["a"].providedElsewhere is True
    assert got[2] == {}
    assert got[3] is None and got[4] is None and got[5] is None and got[6] is None
    assert list(got[7]) == ["a"] and (got[7]["a"] is None or got[7]["a"].value is None)  # key kept, no value


def test_numbers_keep_their_digits_and_loose_json_is_refused(spark):
    rows = [  # made-up payload texts
        ('{"a": {"value": 1e3}, "b": {"value": 141.50}, "c": {"value": "x 1.0 \\" 2"}}',),
        ('{"a": {"value": "1"}} tail',), ("{'a': {'value': '1'}}",),
    ]
    got = [r.m for r in spark.createDataFrame(rows, "t string").select(parse_payload("t").alias("m")).collect()]
    assert {k: v.value for k, v in got[0].items()} == {"a": "1e3", "b": "141.50", "c": 'x 1.0 " 2'}
    assert got[1] is None and got[2] is None


def test_merged_text_leaves_other_members_as_written(spark):
    rows = [  # made-up payload texts
        ('{"a": {"value": 143.0, "created": null, "extra": "keep"}, "n": 5, "t": true, "s": "5", "z": null}',),
        ('{"b": {"value": "old"}, "a": [1, 2]}',), (None,), ("not json",),
    ]
    patch = F.create_map(F.lit("b"), F.lit('{"value":"new"}'))
    got = [json.loads(r.m) for r in spark.createDataFrame(rows, "t string").select(
        merged_text(F.col("t"), patch).alias("m")).collect()]
    new = {"b": {"value": "new"}}
    assert got[0] == {"a": {"value": 143.0, "created": None, "extra": "keep"}, "n": 5, "t": True, "s": "5", "z": None,
                      **new}
    assert got[1] == {"a": [1, 2], **new}
    assert got[2] == got[3] == new


def test_strict_day_refuses_text_that_is_not_a_time(spark):
    texts = ["2024-04-20", "2024-04-20T09:00:00.5Z", "2024-04-20 09:00", "2024-04-20Tsoon", "2024-04-20x", "2024-02-30"]
    got = spark.createDataFrame([(t,) for t in texts], "s string").select(strict_stamp_day("s").alias("d")).collect()
    assert [r.d is not None for r in got] == [True, True, True, False, False, False]


def test_merge_right_wins_and_null_left_is_empty(spark):
    df = spark.createDataFrame([('{"a": {"value": "1"}, "b": {"value": "2"}}', '{"b": {"value": "3"}}'),
                                (None, '{"c": {"value": "4"}}')], "l string, r string")
    got = [r.m for r in df.select(merge_payloads(parse_payload("l"), parse_payload("r")).alias("m")).collect()]
    assert {k: v.value for k, v in got[0].items()} == {"a": "1", "b": "3"}
    assert {k: v.value for k, v in got[1].items()} == {"c": "4"}


def test_update_event_payloads_keeps_other_columns(spark):
    t = tables(spark, [event(1, 1, VISIT, "SCHEDULE", "2024-04-10", updated="2024-04-01T00:00:00"),
                       event(2, 1, VISIT, "SCHEDULE", "2024-04-11")])
    patched = {r.event_id: r for r in update_event_payloads(
        t.events, spark.createDataFrame([(1, '{"x": {"value": "1"}}')], "event_id long, data string")).collect()}
    assert patched[1].data == '{"x": {"value": "1"}}' and patched[1].updated_at == dt.datetime(2024, 4, 1)
    assert patched[2].data == "{}"


def test_only_strict_json_objects_are_loaded(spark, tmp_path):
    texts = ['{"a": {"value": "1"}}', '{"a": {"value": "1"}} junk', "{'a': {'value': '1'}}", '[1]', None, '{"a"', "{}"]
    root = write_tables(tables(spark, [event(i, 1, LAB, "ACTIVE", data=text) for i, text in enumerate(texts)]), str(tmp_path))
    assert {r.event_id for r in q.load_tracker_events(spark, root).collect()} == {0, 6}
    assert {r.event_id: r.reason for r in q.invalid_payload_events(spark, root).collect()} == {
        1: "malformed", 2: "malformed", 3: "malformed", 4: "null", 5: "malformed"}
