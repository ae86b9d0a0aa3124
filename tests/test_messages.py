"""Message parsing on hand-worked cases. All messages are made up for the tests, the broken ones on purpose."""

from __future__ import annotations

import pytest

from roadlens.sources.messages import parse_csv_messages, parse_json_messages

GOOD_JSON = '{"actionTime":5,"monitorId":"0001","speed":60.5,"note":{"a":[1]}}'


@pytest.mark.parametrize(("value", "ok", "monitor_id", "speed"), [
    (GOOD_JSON, True, "0001", 60.5),
    (GOOD_JSON + " \n", True, "0001", 60.5),
    ('{"action_time":5,"monitor_id":"0002","speed":null}', True, "0002", None),
    ('{"actionTime":5,"monitorId":null,"monitor_id":"0002","speed":1}', True, None, 1.0),
    (GOOD_JSON + " " + GOOD_JSON, False, None, None),
    (GOOD_JSON + "," + GOOD_JSON, False, None, None),
    (GOOD_JSON + " junk}", False, None, None),
    (GOOD_JSON[:-9], False, None, None),
    ('{"actionTime":1},"x":1', False, None, None),
    ('{"actionTime":1},"message":{"actionTime":2}', False, None, None),
    ('{"actionTime":1},"end 1":1}', False, None, None),
    ("{'actionTime':5,'monitorId':'0001','speed':1}", False, None, None),
    ('{"actionTime":5,"speed":"NaN"}', False, None, None),
    ('{"actionTime":5,"speed":NaN}', False, None, None),
    ('{"actionTime":5,"speed":"60"}', False, None, None),
    ('{"actionTime":5.5,"speed":60}', False, None, None),
    ('{"actionTime":null,"action_time":5}', False, None, None),
    ('[{"actionTime":5}]', False, None, None),
    ("", False, None, None),
    (None, False, None, None),
])
def test_json_message(spark, value, ok, monitor_id, speed):
    df = spark.createDataFrame([(0, 1, value)], "partition int, offset long, value string")
    row = parse_json_messages(df).first()
    assert (row.ok, row.monitor_id, row.speed) == (ok, monitor_id, speed)


@pytest.mark.parametrize(("value", "ok"), [
    ("5,0001,1,A1,60,01,001", True), ("-5,0001,1,A1,,01,", True), ("5,0001,1,A1,60,01,001,", True),
    ("5\n,0001,1,A1,60,01,001", False), ("5,0001,1,A1,60\n,01,001", False), ("5,0001,1,A1,NaN,01,001", False),
    (" 5,0001,1,A1,60,01,001", False), ("5,0001", False), (None, False),
])
def test_csv_message(spark, value, ok):
    df = spark.createDataFrame([(0, 1, value)], "partition int, offset long, value string")
    assert parse_csv_messages(df).first().ok == ok
