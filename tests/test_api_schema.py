"""Fields and types of small API responses that are made up for the test."""

from __future__ import annotations

import datetime as dt

from tidewater.plans.api_schema import api_schema_drift


def test_fields_appear_vanish_and_change_their_type(spark):
    bodies = [
        (1, 200, '{"id":1,"old":true,"of":{"a.b":null},"list":[1,"x",[2.0],{"k":1},{"k":"y"}]}'),
        (2, 200, '{"list":[],"id":2.0}'), (3, 200, '{"id":"3"}'), (3, 200, '{"id":"3"}'),
        (4, 500, '{"id":1}'), (5, 200, "[1]"), (5, 200, '{"id":'), (5, 200, None), (6, None, '{"id":1}'), (7, 200, "{}"),
    ]
    rows = [("e", status, body, dt.date(2025, 6, day)) for day, status, body in bodies]
    frame = spark.createDataFrame(rows, "endpoint string, status int, body string, ingest_date date")
    found = {(r.field, r.json_type): (r.first_day.day, r.last_day.day, r.responses) for r in api_schema_drift(frame).collect()}
    assert found == {
        ("id", "number"): (1, 2, 2), ("id", "string"): (3, 3, 2), ("old", "boolean"): (1, 1, 1), ("of", "object"): (1, 1, 1),
        ("of.a.b", "null"): (1, 1, 1), ("list", "array"): (1, 2, 2), ("list[]", "number"): (1, 1, 1), ("list[]", "string"): (1, 1, 1),
        ("list[]", "array"): (1, 1, 1), ("list[][]", "number"): (1, 1, 1), ("list[]", "object"): (1, 1, 1),
        ("list[].k", "number"): (1, 1, 1), ("list[].k", "string"): (1, 1, 1),
    }
    assert api_schema_drift(frame.limit(0)).count() == 0
