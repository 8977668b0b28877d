from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.catalog_bruteforce import load
from tests.helpers import assert_same_rows
from tidewater.plans import catalog, reports
from tidewater.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loaded(request, spark, data_root):
    responses = read_table(spark, f"{data_root}/{request.param}", "api_responses")
    rows = [r.asDict() for r in responses.collect()]
    return catalog.build_tables(responses), load(rows)


def test_entities_match_brute_force(loaded):
    tables, expected = loaded
    assert_same_rows(tables.entities, expected["entities"])


def test_bridges_and_stats_match_brute_force(loaded):
    tables, expected = loaded
    assert_same_rows(tables.entity_types.select("entity_id", "type_name", "slot"), expected["entity_types"])
    assert_same_rows(tables.entity_abilities.select("entity_id", "ability_name", "is_hidden", "slot"),
                     expected["entity_abilities"])
    assert_same_rows(tables.stats, expected["stats"])
    assert_same_rows(tables.entity_moves.select("entity_id", "move_name", "learn_method", "level_learned_at",
                                                "version_group"), expected["entity_moves"])


def test_rejects_and_lookup_match_brute_force(loaded):
    tables, expected = loaded
    assert_same_rows(tables.rejected, expected["rejected"])
    assert_same_rows(tables.lookup, list(expected["lookup"].values()))


def test_dimensions_are_complete_unique_and_consistent(loaded):
    tables, expected = loaded
    for dim in ("types", "abilities", "moves"):
        d = tables.table(dim)
        assert sorted(r["name"] for r in d.collect()) == sorted(expected[dim])
        assert d.select("id").distinct().count() == d.count()
    bad = tables.entity_types.join(tables.types, tables.entity_types.type_id == tables.types.id, "left_anti")
    assert bad.count() == 0
    moves = tables.entity_moves
    assert moves.select("row_id").distinct().count() == moves.count()
    check = moves.join(tables.moves.select(F.col("id").alias("move_id"), F.col("name").alias("move_name")),
                       ["move_id", "move_name"], "left_anti")
    assert check.count() == 0


def test_reports_laws(loaded):
    tables, expected = loaded
    per_gen = reports.entities_per_generation(tables).collect()
    assert sum(r["total_entities"] for r in per_gen) == len(expected["entities"])
    assert [r["generation"] for r in per_gen] == sorted(r["generation"] for r in per_gen)
    types = reports.most_common_types(tables).collect()
    assert sum(r["total_entities"] for r in types) == len(expected["entity_types"])
    top = reports.top_entities_by_stat(tables).collect()
    hp = sorted(((-s[2], s[0]) for s in expected["stats"] if s[1] == "hp"))[:10]
    assert [(-r["hp"], r["id"]) for r in top] == hp
    counts = {r["tabela"]: r["total"] for r in
              reports.table_row_counts({n: tables.table(n) for n in catalog.TABLE_ORDER}).collect()}
    assert counts["entities"] == len(expected["entities"])
    assert counts["entity_moves"] == len(expected["entity_moves"])
    assert counts["moves"] == len(expected["moves"])


def test_moves_per_version_group(loaded):
    tables, expected = loaded
    got = {r["version_group"]: (r["total_moves"], r["total_entities"]) for r in reports.moves_per_version_group(tables).collect()}
    want = {}
    for eid, move, _method, _level, vg in expected["entity_moves"]:
        moves, ents = want.setdefault(vg, (set(), set()))
        moves.add(move)
        ents.add(eid)
    assert got == {vg: (len(m), len(e)) for vg, (m, e) in want.items()}


def test_report_export_keeps_row_order(spark, data_root, tmp_path):
    import csv
    import glob

    tables = catalog.build_tables(read_table(spark, f"{data_root}/sf0.01", "api_responses"))
    out = reports.catalog_report_export(spark, tables, str(tmp_path))
    assert out.count() == 9
    ids = []
    for part in sorted(glob.glob(f"{tmp_path}/01_entity_overview.csv/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            ids += [int(r["id"]) for r in csv.DictReader(fh)]
    assert ids == sorted(ids) and len(ids) == tables.entities.count()
    hp = []
    for part in sorted(glob.glob(f"{tmp_path}/05_top10_hp.csv/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            hp += [(-int(r["hp"]), int(r["id"])) for r in csv.DictReader(fh)]
    assert hp == sorted(hp)
