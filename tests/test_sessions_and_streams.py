from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_multiset
from tidewater.plans import staging
from tidewater.sources.tables import read_table


def T0():
    return dt.datetime(2025, 6, 1, 23, 0, 0)


def rows(frame):
    return as_multiset(tuple(r) for r in frame.collect())


def test_late_events_report_counts_every_event(spark, data_root):
    lines = read_table(spark, f"{data_root}/odd", "nav_log_lines")
    events = staging.unique_events(lines)
    report = staging.late_log_events(events)
    assert report.agg(F.sum("events")).first()[0] == events.count()
