"""Plain-Python statements of results, used to check jobs on small tables."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata

TIME_RE = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?")


def event_time(text):
    """UTC naive datetime of an ISO-8601 event time, or None."""
    if not isinstance(text, str):
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    day, clock, frac, zone = m.groups()
    frac = (frac or ".0")[1:7].ljust(6, "0")
    zone = "+00:00" if zone in (None, "Z") else zone
    try:
        t = dt.datetime.fromisoformat(f"{day}T{clock}.{frac}{zone}")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def strict_object(line):
    """The parsed JSON object of a line, or None when the line is not exactly one object."""
    try:
        value = json.loads(line.strip(), object_pairs_hook=_no_duplicates)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def ingest_rows(lines):
    out = []
    for line_id, line in lines:
        obj = strict_object(line)
        ok = (
            obj is not None
            and all(isinstance(obj.get(k), str) for k in ("id", "aggregate_id", "type"))
            and (obj.get("data") is None or isinstance(obj.get("data"), dict))
        )
        if not ok:
            out.append((line_id, None, None, None, None, None, None, None, "quarantined"))
            continue
        data = obj.get("data") or {}

        def s(v):
            return v if isinstance(v, str) else None

        ts = obj.get("timestamp")
        out.append((line_id, obj["id"], obj["aggregate_id"], obj["type"], event_time(ts) if isinstance(ts, str) else None,
                    s(data.get("birthdate")), s(data.get("customer_id")), s(data.get("name")), "ok"))
    return out


def json_type(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def member_paths(value, prefix=""):
    found = set()
    if isinstance(value, dict):
        items = [((f"{prefix}.{k}" if prefix else k), v) for k, v in value.items()]
    elif isinstance(value, list):
        items = [(f"{prefix}[]", v) for v in value]
    else:
        items = []
    for path, v in items:
        found.add((path, json_type(v)))
        found |= member_paths(v, path)
    return found


def drift_rows(lines):
    counts = {}
    for source, line in lines:
        obj = strict_object(line)
        if obj is None:
            counts[(source, "<invalid>", None)] = counts.get((source, "<invalid>", None), 0) + 1
            continue
        for path, kind in member_paths(obj):
            counts[(source, path, kind)] = counts.get((source, path, kind), 0) + 1
    return [(s, p, k, n) for (s, p, k), n in counts.items()]


def normalize_name(name):
    return unicodedata.normalize("NFC", " ".join(name.split())).casefold()


def identity_clusters(payloads):
    """payloads: (customer_id, name, birthdate) rows."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for cid, name, birth in payloads:
        if cid is None or cid.strip() == "":
            continue
        cid = cid.strip().lower()
        parent.setdefault(cid, cid)
        if name is None or birth is None:
            continue
        n = normalize_name(name)
        b = birth.strip()
        if not n or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", b):
            continue
        try:
            dt.date.fromisoformat(b)
        except ValueError:
            continue
        groups.setdefault((n, b), []).append(cid)
    for ids in groups.values():
        for other in ids[1:]:
            union(ids[0], other)
    roots = {c: find(c) for c in parent}
    sizes = {}
    for r in roots.values():
        sizes[r] = sizes.get(r, 0) + 1
    return [(c, r, sizes[r]) for c, r in roots.items()]
