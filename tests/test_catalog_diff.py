"""Differences between loaded and newest documents against plain Python."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import catalog_bruteforce
from tidewater.plans import catalog_diff
from tidewater.sources.tables import read_table

TABLES = ["entities", "entity_types", "entity_abilities", "entity_moves", "stats"]


def expected_differences(rows):
    valid = {}
    for row in sorted((r for r in rows if r["endpoint"] == "entity" and r["status"] == 200 and r["body"]), key=lambda r: (r["fetched_at"], r["url"])):
        reason, entity = catalog_bruteforce.reason(row["body"])
        if reason is None:
            valid.setdefault(entity, []).append(row)
    found = {}
    for entity, documents in valid.items():
        loaded, newest = (catalog_bruteforce.load([documents[k]]) for k in (0, -1))
        for table in TABLES:
            old, new = (Counter(r[:5] if table == "entities" else r for r in side[table]) for side in (loaded, newest))
            if old != new:
                found[entity, table] = ((new - old).total(), (old - new).total())
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_differences_equal_plain_python(spark, data_root, folder):
    responses = read_table(spark, f"{data_root}/{folder}", "api_responses")
    found = {(r.entity_id, r.tabela): (r.rows_added, r.rows_removed) for r in catalog_diff.catalog_refresh_diff(responses, lambda df: df).collect()}
    assert found == expected_differences([r.asDict() for r in responses.collect()])
    assert found or folder != "sf0.1"
