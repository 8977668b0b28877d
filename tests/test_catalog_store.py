from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import as_multiset
from tidewater.plans import catalog, catalog_store
from tidewater.sources.tables import read_table

FIXED = {
    "entities": ["id", "name", "base_experience", "height", "weight", "generation"],
    "types": ["name"], "abilities": ["name"], "moves": ["name"],
    "entity_types": ["entity_id", "type_name", "slot"],
    "entity_abilities": ["entity_id", "ability_name", "is_hidden", "slot"],
    "entity_moves": ["entity_id", "move_name", "learn_method", "level_learned_at", "version_group"],
    "stats": ["entity_id", "stat_name", "base_stat", "effort"],
}


def snapshot(store):
    tables = store.tables()
    return {n: as_multiset(tuple(r) for r in tables[n].select(*cols).collect()) for n, cols in FIXED.items()}


@pytest.fixture(scope="module")
def responses(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "api_responses")


@pytest.fixture(scope="module")
def clean(spark, responses, tmp_path_factory):
    store = catalog_store.CatalogStore(spark, str(tmp_path_factory.mktemp("clean")))
    store.load(responses, "all")
    return store


def test_load_matches_single_pass_and_rerun_adds_nothing(spark, responses, clean):
    direct = catalog.build_tables(responses)
    snap = snapshot(clean)
    assert snap["entities"] == as_multiset(tuple(r) for r in direct.entities.select(*FIXED["entities"]).collect())
    again = clean.load(responses, "all")
    assert again.already_committed
    rejects = clean.rejects().count()
    clean.load(responses, "rerun")
    assert snapshot(clean) == snap
    assert clean.rejects().count() == rejects
    ids_before = {r["name"]: r["id"] for r in clean.table("moves").collect()}
    assert len(ids_before) == clean.table("moves").count()


@pytest.mark.parametrize("share", [0.2, 0.5, 0.8])
def test_loading_up_to_a_day_and_then_the_rest_equals_one_load(spark, responses, clean, tmp_path, share):
    store = catalog_store.CatalogStore(spark, str(tmp_path))
    days = sorted(r[0] for r in responses.select("ingest_date").distinct().collect())
    earlier = F.col("ingest_date") < F.lit(days[int(len(days) * share)])
    store.load(responses.filter(earlier), "first")
    first_ids = {r["name"]: r["id"] for r in store.table("types").collect()}
    store.load(responses.filter(~earlier), "second")
    assert snapshot(store) == snapshot(clean)
    later_ids = {r["name"]: r["id"] for r in store.table("types").collect()}
    assert all(later_ids[n] == i for n, i in first_ids.items())


def test_stop_before_commit_then_rerun_equals_clean_run(spark, responses, clean, tmp_path):
    store = catalog_store.CatalogStore(spark, str(tmp_path))
    with pytest.raises(RuntimeError):
        store.load(responses, "all", fail_before_commit=True)
    assert store.table("entities").count() == 0
    store.load(responses, "all")
    assert snapshot(store) == snapshot(clean)


def test_constraint_check_clean_and_tampered(spark, clean):
    tables = clean.tables()
    assert catalog_store.constraint_violations(tables).count() == 0
    tampered = dict(tables)
    # Made-up damage for the test: a repeated entity, a too-long type name and an orphan stat row.
    tampered["entities"] = tables["entities"].unionByName(tables["entities"].limit(1))
    tampered["types"] = tables["types"].unionByName(
        spark.createDataFrame([(10**12, "x" * 60)], catalog.DIMENSION_SCHEMA))
    tampered["stats"] = tables["stats"].unionByName(
        spark.createDataFrame([(-5, "hp", 1, 0)], catalog.STATS_SCHEMA))
    found = {(r["table_name"], r["rule"]) for r in catalog_store.constraint_violations(tampered).collect()}
    assert found == {("entities", "duplicate_key"), ("types", "max_length"), ("stats", "orphan_reference")}


def test_cascade_delete_removes_dependents(spark, clean):
    tables = clean.tables()
    gone = tables["entities"].limit(2).select("id")
    out = catalog_store.cascade_delete(tables, gone, tables["types"].limit(1).select("id"))
    ids = [r["id"] for r in gone.collect()]
    for child in ("entity_types", "entity_abilities", "entity_moves", "stats"):
        assert out[child].filter(F.col("entity_id").isin(ids)).count() == 0
    assert out["entities"].count() == tables["entities"].count() - 2
    assert out["abilities"].count() == tables["abilities"].count()
    assert catalog_store.constraint_violations(out).count() == 0


def test_load_summary_adds_up(spark, responses):
    rows = {r["status"]: r for r in catalog_store.catalog_load_summary(responses).collect()}
    assert set(rows) == {"loaded", "skipped", "rejected", "failed", "advertised"}
    total = responses.filter(F.col("endpoint") == "entity").count()
    assert sum(rows[s]["documents"] for s in ("loaded", "skipped", "rejected", "failed")) == total
    assert rows["loaded"]["entities"] == catalog.build_tables(responses).entities.count()
