"""A slow, obvious, single-process restatement of the catalog loading rules, used only to check the
Spark jobs on small inputs."""

from __future__ import annotations

import json

LIMITS = {"entity": 100, "ability": 100, "move": 100, "version_group": 100, "type": 50, "stat": 50,
          "learn_method": 50}


def _has(o, *path):
    for k in path:
        if not isinstance(o, dict) or k not in o:
            return False
        o = o[k]
    return True


def _get(o, *path):
    for k in path:
        if not isinstance(o, dict):
            return None
        o = o.get(k)
    return o


def _is_null(o, *path):
    return _has(o, *path) and _get(o, *path) is None


def _arr(d, name):
    v = d.get(name)
    return v if isinstance(v, list) else []


def _long(v, limit):
    return isinstance(v, str) and len(v) > limit


def reason(body):
    try:
        d = json.loads(body)
    except ValueError:
        return "malformed_json", None
    if not isinstance(d, dict):
        return "malformed_json", None
    eid = d.get("id") if isinstance(d.get("id"), int) and not isinstance(d.get("id"), bool) else None
    types, abilities, moves, stats = (_arr(d, n) for n in ("types", "abilities", "moves", "stats"))
    details = [x for m in moves for x in (_get(m, "version_group_details") or [])] if all(
        isinstance(_get(m, "version_group_details") or [], list) for m in moves) else []
    missing = (not _has(d, "id") or not _has(d, "name") or not _has(d, "species", "url")
               or any(not _has(x, "slot") or not _has(x, "type", "name") for x in types)
               or any(not _has(x, "ability", "name") or not _has(x, "is_hidden") or not _has(x, "slot") for x in abilities)
               or any(not _has(m, "move", "name") for m in moves)
               or any(not _has(x, "level_learned_at") or not _has(x, "move_learn_method", "name")
                      or not _has(x, "version_group", "name") for x in details)
               or any(not _has(x, "base_stat") or not _has(x, "effort") or not _has(x, "stat", "name") for x in stats))
    if missing:
        return "missing_field", eid
    if any(_is_null(d, n) for n in ("types", "abilities", "moves", "stats")) or any(
            _is_null(m, "version_group_details") for m in moves):
        return "null_array", eid
    if (_is_null(d, "id") or _is_null(d, "name") or any(_is_null(x, "type", "name") for x in types)
            or any(_is_null(x, "is_hidden") or _is_null(x, "ability", "name") for x in abilities)
            or any(_is_null(m, "move", "name") for m in moves)
            or any(_is_null(x, "base_stat") or _is_null(x, "effort") or _is_null(x, "stat", "name") for x in stats)):
        return "null_value", eid
    if (_long(d.get("name"), LIMITS["entity"]) or any(_long(_get(x, "type", "name"), LIMITS["type"]) for x in types)
            or any(_long(_get(x, "ability", "name"), LIMITS["ability"]) for x in abilities)
            or any(_long(_get(m, "move", "name"), LIMITS["move"]) for m in moves)
            or any(_long(_get(x, "version_group", "name"), LIMITS["version_group"])
                   or _long(_get(x, "move_learn_method", "name"), LIMITS["learn_method"]) for x in details)
            or any(_long(_get(x, "stat", "name"), LIMITS["stat"]) for x in stats)):
        return "too_long", eid
    return None, eid


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def load(rows):
    """rows: dicts of api_responses. Returns a dict of expected tables as lists of tuples."""
    cands = sorted((r for r in rows if r["endpoint"] == "entity" and r["status"] == 200 and r["body"] is not None),
                   key=lambda r: (r["fetched_at"], r["url"]))
    loaded, rejects = {}, []
    for r in cands:
        why, eid = reason(r["body"])
        if eid is not None and eid in loaded:
            continue
        if why:
            rejects.append((r["url"], r["fetched_at"], eid, why))
            continue
        loaded[eid] = json.loads(r["body"])
    species = {}
    for r in sorted((r for r in rows if r["endpoint"] == "species" and r["status"] == 200 and r["body"] is not None),
                    key=lambda r: r["fetched_at"]):
        species.setdefault(r["url"], r["body"])

    def generation(url):
        body = species.get(url)
        if body is None:
            return "unknown"
        try:
            g = _get(json.loads(body), "generation", "name")
        except ValueError:
            return "unknown"
        return g if isinstance(g, str) else "unknown"

    out = {"entities": [], "entity_types": [], "entity_abilities": [], "entity_moves": [], "stats": [],
           "rejected": rejects, "types": set(), "abilities": set(), "moves": set(), "lookup": {}}
    for eid, d in loaded.items():
        surl = _get(d, "species", "url")
        out["lookup"][surl] = (surl, surl in species, generation(surl))
        out["entities"].append((eid, d["name"], _int(d.get("base_experience")), _int(d.get("height")),
                                _int(d.get("weight")), generation(surl)))
        seen = set()
        for x in _arr(d, "types"):
            n = x["type"]["name"]
            out["types"].add(n)
            if n not in seen:
                seen.add(n)
                out["entity_types"].append((eid, n, x["slot"]))
        seen = set()
        for x in _arr(d, "abilities"):
            n = x["ability"]["name"]
            out["abilities"].add(n)
            if n not in seen:
                seen.add(n)
                out["entity_abilities"].append((eid, n, x["is_hidden"], x["slot"]))
        for m in _arr(d, "moves"):
            out["moves"].add(m["move"]["name"])
            for det in m.get("version_group_details") or []:
                out["entity_moves"].append((eid, m["move"]["name"], det["move_learn_method"]["name"],
                                            det["level_learned_at"], det["version_group"]["name"]))
        seen = set()
        for x in _arr(d, "stats"):
            n = x["stat"]["name"]
            if n not in seen:
                seen.add(n)
                out["stats"].append((eid, n, x["base_stat"], x["effort"]))
    return out
