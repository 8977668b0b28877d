"""The creature catalog: from landed API responses to eight relational tables.

Entity documents are parsed once into a VARIANT, validated (the first failing rule is the reject
reason), and each entity id is loaded from its first valid document in (fetched_at, url) order. The
loading document of every id is chosen with a ``min_by`` aggregation, so repeated fetches of one id
collapse map-side and only one document per id and map task crosses the shuffle. Arrays are unnested
with ``posexplode``; "first element wins" is an aggregation keyed by (entity, name) over the position.

Tables: ``entities``, the name dimensions ``types``, ``abilities`` and ``moves``, the bridges
``entity_types`` and ``entity_abilities``, the detail fact ``entity_moves`` and long-form ``stats``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.jsonpaths import (absent, any_of, array_at, int_at, json_null, length_over,
                                           string_at, vget)
from tidewater.operators.once import with_computed
from tidewater.operators.surrogate import extend_dimension

UNKNOWN_GENERATION = "unknown"

#: Columns that order documents: the first valid one of an id is loaded.
LANDING_ORDER = ("fetched_at", "url")

# Longest allowed names, from the catalog table definitions.
NAME_LIMITS = {"entity": 100, "ability": 100, "move": 100, "version_group": 100,
               "type": 50, "stat": 50, "learn_method": 50}

ENTITIES_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("base_experience", T.IntegerType()), T.StructField("height", T.IntegerType()),
    T.StructField("weight", T.IntegerType()), T.StructField("generation", T.StringType()),
])
DIMENSION_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
ENTITY_TYPES_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()), T.StructField("type_id", T.LongType()),
    T.StructField("type_name", T.StringType()), T.StructField("slot", T.IntegerType()),
])
ENTITY_ABILITIES_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()), T.StructField("ability_id", T.LongType()),
    T.StructField("ability_name", T.StringType()), T.StructField("is_hidden", T.BooleanType()),
    T.StructField("slot", T.IntegerType()),
])
ENTITY_MOVES_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("entity_id", T.LongType()),
    T.StructField("move_id", T.LongType()), T.StructField("move_name", T.StringType()),
    T.StructField("learn_method", T.StringType()), T.StructField("level_learned_at", T.IntegerType()),
    T.StructField("version_group", T.StringType()),
])
STATS_SCHEMA = T.StructType([
    T.StructField("entity_id", T.LongType()), T.StructField("stat_name", T.StringType()),
    T.StructField("base_stat", T.IntegerType()), T.StructField("effort", T.IntegerType()),
])
#: Root rows as stored: with the species url instead of the generation, which species responses decide.
ENTITY_FACTS_SCHEMA = T.StructType([*ENTITIES_SCHEMA.fields[:-1], T.StructField("species_url", T.StringType())])
SPECIES_SCHEMA = T.StructType([
    T.StructField("species_url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("generation", T.StringType()),
])
REJECTS_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("entity_id", T.LongType()), T.StructField("reason", T.StringType()),
])

TABLE_SCHEMAS = {
    "entities": ENTITIES_SCHEMA, "types": DIMENSION_SCHEMA, "entity_types": ENTITY_TYPES_SCHEMA,
    "abilities": DIMENSION_SCHEMA, "entity_abilities": ENTITY_ABILITIES_SCHEMA, "moves": DIMENSION_SCHEMA,
    "entity_moves": ENTITY_MOVES_SCHEMA, "stats": STATS_SCHEMA,
}
TABLE_ORDER = ["entities", "types", "entity_types", "abilities", "entity_abilities", "moves",
               "entity_moves", "stats"]

_TYPES = array_at("_v", "$.types")
_ABILITIES = array_at("_v", "$.abilities")
_MOVES = array_at("_v", "$.moves")
_STATS = array_at("_v", "$.stats")


def _details(m: str) -> str:
    return array_at(m, "$.version_group_details")


_MISSING = " OR ".join([
    absent("_v", "$.id"), absent("_v", "$.name"), absent("_v", "$.species.url"),
    any_of(_TYPES, "x", f"{absent('x', '$.slot')} OR {absent('x', '$.type.name')}"),
    any_of(_ABILITIES, "x", f"{absent('x', '$.ability.name')} OR {absent('x', '$.is_hidden')} OR {absent('x', '$.slot')}"),
    any_of(_MOVES, "m", f"{absent('m', '$.move.name')} OR " + any_of(
        _details("m"), "d", f"{absent('d', '$.level_learned_at')} OR {absent('d', '$.move_learn_method.name')} "
                            f"OR {absent('d', '$.version_group.name')}")),
    any_of(_STATS, "x", f"{absent('x', '$.base_stat')} OR {absent('x', '$.effort')} OR {absent('x', '$.stat.name')}"),
])

_NULL_ARRAY = " OR ".join([
    json_null("_v", "$.types"), json_null("_v", "$.abilities"), json_null("_v", "$.moves"),
    json_null("_v", "$.stats"), any_of(_MOVES, "m", json_null("m", "$.version_group_details")),
])

_NULL_VALUE = " OR ".join([
    json_null("_v", "$.id"), json_null("_v", "$.name"),
    any_of(_TYPES, "x", json_null("x", "$.type.name")),
    any_of(_ABILITIES, "x", f"{json_null('x', '$.is_hidden')} OR {json_null('x', '$.ability.name')}"),
    any_of(_MOVES, "m", json_null("m", "$.move.name")),
    any_of(_STATS, "x", f"{json_null('x', '$.base_stat')} OR {json_null('x', '$.effort')} OR {json_null('x', '$.stat.name')}"),
])

_TOO_LONG = " OR ".join([
    length_over("_v", "$.name", NAME_LIMITS["entity"]),
    any_of(_TYPES, "x", length_over("x", "$.type.name", NAME_LIMITS["type"])),
    any_of(_ABILITIES, "x", length_over("x", "$.ability.name", NAME_LIMITS["ability"])),
    any_of(_MOVES, "m", f"{length_over('m', '$.move.name', NAME_LIMITS['move'])} OR " + any_of(
        _details("m"), "d", f"{length_over('d', '$.version_group.name', NAME_LIMITS['version_group'])} OR "
                            f"{length_over('d', '$.move_learn_method.name', NAME_LIMITS['learn_method'])}")),
    any_of(_STATS, "x", length_over("x", "$.stat.name", NAME_LIMITS["stat"])),
])


def reject_reason() -> Column:
    """The first validation rule a parsed entity document (column ``_v``) breaks; NULL when valid."""
    is_object = F.col("_v").isNotNull() & F.expr("schema_of_variant(_v)").startswith("OBJECT")
    return (F.when(~is_object, F.lit("malformed_json"))
            .when(F.expr(_MISSING), F.lit("missing_field"))
            .when(F.expr(_NULL_ARRAY), F.lit("null_array"))
            .when(F.expr(_NULL_VALUE), F.lit("null_value"))
            .when(F.expr(_TOO_LONG), F.lit("too_long")))


def entity_responses(responses: DataFrame) -> DataFrame:
    """Successful entity responses (status 200 with a body)."""
    return responses.filter((F.col("endpoint") == "entity") & (F.col("status") == 200) & F.col("body").isNotNull())


def parse_entity_documents(responses: DataFrame, stored_ids: DataFrame | None = None, order: Sequence[str] = LANDING_ORDER) -> DataFrame:
    """Candidate documents with the parsed variant, the entity id, the order key and the reject reason.

    Documents whose id is in ``stored_ids`` are dropped before the validation rules are evaluated.
    """
    docs = entity_responses(responses).select("url", "fetched_at", "ingest_date", "body", F.struct(*order).alias("_key"))
    parsed = with_computed(docs, _v=F.expr("try_parse_json(body)")).drop("body")
    parsed = with_computed(parsed, entity_id=F.expr("try_variant_get(_v, '$.id', 'bigint')"))
    if stored_ids is not None:
        parsed = parsed.join(stored_ids.select(F.col("id").alias("entity_id")), "entity_id", "left_anti")
    return with_computed(parsed, reason=reject_reason())


@dataclass
class DocumentSelection:
    """Loading document per id, the rejected documents, and all parsed candidates."""
    loaded: DataFrame      # entity_id, _first, url, fetched_at, ingest_date, _v
    rejected: DataFrame    # url, fetched_at, entity_id, reason
    candidates: DataFrame


def select_documents(responses: DataFrame, stored_ids: DataFrame | None = None, order: Sequence[str] = LANDING_ORDER) -> DocumentSelection:
    """Pick the loading document of each new id and the rejects, by the columns of ``order``.

    Documents whose id is already stored are skipped before validation. A document of an id that an
    earlier valid document loads is skipped, never rejected.
    """
    cands = parse_entity_documents(responses, stored_ids, order)
    valid = cands.filter(F.col("reason").isNull() & F.col("entity_id").isNotNull())
    loaded = valid.groupBy("entity_id").agg(
        F.min("_key").alias("_first"),
        F.min_by(F.struct("url", "fetched_at", "ingest_date", "_v"), "_key").alias("_doc"),
    ).select("entity_id", "_first", "_doc.url", "_doc.fetched_at", "_doc.ingest_date", "_doc._v")
    bad = cands.filter(F.col("reason").isNotNull() | F.col("entity_id").isNull())
    rejected = (bad.join(loaded.select("entity_id", "_first"), "entity_id", "left")
                .filter(F.col("_first").isNull() | (F.col("_key") < F.col("_first")))
                .select("url", "fetched_at", "entity_id",
                        F.coalesce("reason", F.lit("missing_field")).alias("reason")))
    return DocumentSelection(loaded, rejected, cands)


def species_documents(responses: DataFrame) -> DataFrame:
    """Earliest successful species response per url (``species_url``, ``fetched_at``, ``body``)."""
    ok = responses.filter((F.col("endpoint") == "species") & (F.col("status") == 200) & F.col("body").isNotNull())
    return ok.groupBy(F.col("url").alias("species_url")).agg(
        F.min("fetched_at").alias("fetched_at"), F.min_by("body", "fetched_at").alias("body"))


def species_generations(responses: DataFrame) -> DataFrame:
    """Generation name of every fetched species url (earliest successful response); NULL when its
    body does not parse or has no generation name. One row per species url."""
    docs = species_documents(responses).select("species_url", "fetched_at", F.expr("try_parse_json(body)").alias("_s"))
    return docs.select("species_url", "fetched_at", F.expr(string_at("_s", "$.generation.name")).alias("generation"))


def species_generation_lookup(loaded: DataFrame, responses: DataFrame) -> DataFrame:
    """Generation of each species the loaded documents reference, fetched once per url."""
    urls = loaded.select(F.expr(string_at("_v", "$.species.url")).alias("species_url")) \
        .filter(F.col("species_url").isNotNull()).distinct()
    joined = urls.join(species_generations(responses).withColumn("_fetched", F.lit(True)), "species_url", "left")
    return joined.select("species_url", F.coalesce("_fetched", F.lit(False)).alias("fetched"),
                         F.coalesce("generation", F.lit(UNKNOWN_GENERATION)).alias("generation"))


def entity_facts(loaded: DataFrame) -> DataFrame:
    """Root rows: scalar fields of each loading document and the url of its species. A number as name counts as text."""
    return loaded.select(
        F.col("entity_id").alias("id"),
        F.expr("try_variant_get(_v, '$.name', 'string')").alias("name"),
        F.expr(int_at("_v", "$.base_experience")).alias("base_experience"),
        F.expr(int_at("_v", "$.height")).alias("height"),
        F.expr(int_at("_v", "$.weight")).alias("weight"),
        F.expr(string_at("_v", "$.species.url")).alias("species_url"))


def with_generations(facts: DataFrame, generations: DataFrame) -> DataFrame:
    """Root rows with the generation of their species; ``generations`` has one row per fetched species url."""
    return facts.join(generations.select("species_url", "generation"), "species_url", "left").select(
        "id", "name", "base_experience", "height", "weight",
        F.coalesce("generation", F.lit(UNKNOWN_GENERATION)).alias("generation"))


def _first_by_name(rows: DataFrame, name: str, fields: list[str]) -> DataFrame:
    agg = rows.groupBy("entity_id", name).agg(
        F.min_by(F.struct(*fields), "_pos").alias("_f")) if fields else rows.select("entity_id", name).distinct()
    if not fields:
        return agg
    return agg.select("entity_id", name, *[F.col(f"_f.{f}").alias(f) for f in fields])


def type_links(loaded: DataFrame) -> DataFrame:
    """(entity_id, type_name, slot): first element per type name."""
    arr = F.expr("try_variant_get(_v, '$.types', 'array<struct<slot:int,type:struct<name:string>>>')")
    rows = loaded.select("entity_id", F.posexplode(arr).alias("_pos", "_e")).select(
        "entity_id", "_pos", F.col("_e.type.name").alias("type_name"), F.col("_e.slot").alias("slot"))
    return _first_by_name(rows, "type_name", ["slot"])


def ability_links(loaded: DataFrame) -> DataFrame:
    """(entity_id, ability_name, is_hidden, slot): first element per ability name."""
    arr = F.expr("try_variant_get(_v, '$.abilities', "
                 "'array<struct<ability:struct<name:string>,is_hidden:boolean,slot:int>>')")
    rows = loaded.select("entity_id", F.posexplode(arr).alias("_pos", "_e")).select(
        "entity_id", "_pos", F.col("_e.ability.name").alias("ability_name"),
        F.col("_e.is_hidden").alias("is_hidden"), F.col("_e.slot").alias("slot"))
    return _first_by_name(rows, "ability_name", ["is_hidden", "slot"])


def stat_rows(loaded: DataFrame) -> DataFrame:
    """(entity_id, stat_name, base_stat, effort): first element per stat name."""
    arr = F.expr("try_variant_get(_v, '$.stats', 'array<struct<base_stat:int,effort:int,stat:struct<name:string>>>')")
    rows = loaded.select("entity_id", F.posexplode(arr).alias("_pos", "_e")).select(
        "entity_id", "_pos", F.col("_e.stat.name").alias("stat_name"),
        F.col("_e.base_stat").alias("base_stat"), F.col("_e.effort").alias("effort"))
    return _first_by_name(rows, "stat_name", ["base_stat", "effort"])


_MOVES_TYPE = ("array<struct<move:struct<name:string>,version_group_details:array<struct<"
               "level_learned_at:int,move_learn_method:struct<name:string>,version_group:struct<name:string>>>>>")


def move_names(loaded: DataFrame) -> DataFrame:
    """Every move name in the moves arrays, including moves with no details."""
    arr = F.expr(f"try_variant_get(_v, '$.moves', '{_MOVES_TYPE}')")
    return loaded.select(F.explode(arr).alias("_m")).select(F.col("_m.move.name").alias("name"))


def move_rows(loaded: DataFrame) -> DataFrame:
    """One row per move detail, repeats kept; ``row_id`` = entity id in the high 32 bits, detail position low."""
    flat = F.expr(
        f"flatten(transform(try_variant_get(_v, '$.moves', '{_MOVES_TYPE}'), m -> "
        "transform(coalesce(m.version_group_details, array()), d -> named_struct("
        "'move_name', m.move.name, 'learn_method', d.move_learn_method.name, "
        "'level_learned_at', d.level_learned_at, 'version_group', d.version_group.name))))")
    rows = loaded.select("entity_id", F.posexplode(flat).alias("_pos", "_d"))
    return rows.select(
        (F.shiftleft(F.col("entity_id"), 32) + F.col("_pos")).alias("row_id"), "entity_id",
        F.col("_d.move_name").alias("move_name"), F.col("_d.learn_method").alias("learn_method"),
        F.col("_d.level_learned_at").alias("level_learned_at"), F.col("_d.version_group").alias("version_group"))


@dataclass
class CatalogTables:
    entities: DataFrame
    types: DataFrame
    entity_types: DataFrame
    abilities: DataFrame
    entity_abilities: DataFrame
    moves: DataFrame
    entity_moves: DataFrame
    stats: DataFrame
    rejected: DataFrame
    lookup: DataFrame
    facts: DataFrame | None = None        # entities with the species url instead of the generation
    generations: DataFrame | None = None  # species_url, fetched_at, generation

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def _empty_dimension(loaded: DataFrame) -> DataFrame:
    return loaded.sparkSession.createDataFrame([], DIMENSION_SCHEMA)


def build_tables(responses: DataFrame, stored: dict[str, DataFrame] | None = None,
                 materialize: Callable[[DataFrame], DataFrame] | None = None, order: Sequence[str] = LANDING_ORDER) -> CatalogTables:
    """Derive the eight tables for the responses not yet stored.

    With ``stored`` (the committed tables), stored ids are skipped before validation and the name
    dimensions are extended get-or-create; the returned dimensions are complete (old and new rows),
    the other tables hold only the new rows. ``materialize`` (for example a write and read-back)
    is applied to the selected loading documents, so the eight tables derived from them do not each
    repeat the parse and the selection.
    """
    stored = stored or {}
    sel = select_documents(responses, stored.get("entities"), order)
    loaded = sel.loaded if materialize is None else materialize(sel.loaded)
    lookup = species_generation_lookup(loaded, responses)
    facts, generations = entity_facts(loaded), species_generations(responses)
    entities = with_generations(facts, generations)

    t_links, a_links = type_links(loaded), ability_links(loaded)
    dims = {}
    for dim, names in (("types", t_links.select(F.col("type_name").alias("name"))),
                       ("abilities", a_links.select(F.col("ability_name").alias("name"))),
                       ("moves", move_names(loaded))):
        existing = stored.get(dim, _empty_dimension(loaded))
        dims[dim] = extend_dimension(existing, names.filter(F.col("name").isNotNull())).select("id", "name")

    def resolve(links: DataFrame, dim: str, name_col: str, id_col: str) -> DataFrame:
        ids = dims[dim].select(F.col("name").alias(name_col), F.col("id").alias(id_col))
        return links.join(ids, name_col, "inner")

    entity_types = resolve(t_links, "types", "type_name", "type_id").select(
        "entity_id", "type_id", "type_name", "slot")
    entity_abilities = resolve(a_links, "abilities", "ability_name", "ability_id").select(
        "entity_id", "ability_id", "ability_name", "is_hidden", "slot")
    entity_moves = resolve(move_rows(loaded), "moves", "move_name", "move_id").select(
        "row_id", "entity_id", "move_id", "move_name", "learn_method", "level_learned_at", "version_group")
    return CatalogTables(entities, dims["types"], entity_types, dims["abilities"], entity_abilities,
                         dims["moves"], entity_moves, stat_rows(loaded), sel.rejected, lookup, facts, generations)


def written_tables(spark, tables: CatalogTables, out_dir: str) -> CatalogTables:
    """Write the eight tables (and rejects and lookup) once and return them read back."""
    def put(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    return CatalogTables(*[put(n, tables.table(n)) for n in TABLE_ORDER],
                         put("rejected_documents", tables.rejected), put("species_lookup", tables.lookup))


def name_dimensions(tables: CatalogTables) -> DataFrame:
    """The three name dimensions in one long table (dimension, name, id)."""
    return (tables.types.select(F.lit("types").alias("dimension"), "name", "id")
            .unionByName(tables.abilities.select(F.lit("abilities").alias("dimension"), "name", "id"))
            .unionByName(tables.moves.select(F.lit("moves").alias("dimension"), "name", "id")))
