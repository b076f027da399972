"""Raw JSON event lines: validation, parsing, quarantine and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.text import stripped
from eventmart.functions.times import parse_event_time
from eventmart.operators.nested import explode_payload
from eventmart.sources.json_lines import strict_json_object

INGEST_COLUMNS = ["line_id", "id", "aggregate_id", "type", "event_timestamp", "birthdate", "customer_id", "name", "status"]


def _json_type(v: Column) -> Column:
    """JSON type name of a variant value: object, array, string, number, boolean, null."""
    s = F.schema_of_variant(v)
    return (
        F.when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _member(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _string_member(v: Column, path: str) -> Column:
    m = _member(v, path)
    return F.when(F.schema_of_variant(m) == "STRING", F.variant_get(m, "$", "string"))


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Each raw line parsed against the event schema, or quarantined.

    A line is valid when it is exactly one JSON object whose id, aggregate_id
    and type are strings and whose data is absent, null or an object. Valid
    lines keep their string payload fields (other members are ignored) and an
    event time parsed like the flat log; a numeric timestamp is no time.
    Every other line keeps only its line_id and the 'quarantined' status.
    """
    v = F.try_parse_json(stripped("line"))
    data = _member(v, "$.data")
    data_type = F.schema_of_variant(data)
    valid = (
        strict_json_object(F.col("line"))
        & (F.schema_of_variant(_member(v, "$.id")) == "STRING")
        & (F.schema_of_variant(_member(v, "$.aggregate_id")) == "STRING")
        & (F.schema_of_variant(_member(v, "$.type")) == "STRING")
        & (data.isNull() | (data_type == "VOID") | data_type.startswith("OBJECT"))
    )
    parsed = lines.select("line_id", "source_file", "line", v.alias("_v"), F.coalesce(valid, F.lit(False)).alias("_ok"))
    pv = F.col("_v")

    def when_ok(c: Column) -> Column:
        return F.when(F.col("_ok"), c)

    return parsed.select(
        "line_id",
        when_ok(_string_member(pv, "$.id")).alias("id"),
        when_ok(_string_member(pv, "$.aggregate_id")).alias("aggregate_id"),
        when_ok(_string_member(pv, "$.type")).alias("type"),
        when_ok(parse_event_time(_string_member(pv, "$.timestamp"))).alias("event_timestamp"),
        when_ok(_string_member(pv, "$.data.birthdate")).alias("birthdate"),
        when_ok(_string_member(pv, "$.data.customer_id")).alias("customer_id"),
        when_ok(_string_member(pv, "$.data.name")).alias("name"),
        F.when(F.col("_ok"), F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
        "source_file",
        "line",
    )


def json_batch_ingest(lines: DataFrame) -> DataFrame:
    """Valid lines as events, every other line as a quarantined row."""
    return parse_event_lines(lines).select(*INGEST_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Bad lines with their source file, for the quarantine table."""
    return parsed.where(F.col("status") == "quarantined").select("line_id", "source_file", "line")


#: Members of event lines beside the envelope and payload: column, path and type.
FURTHER_MEMBERS = [
    ("note", "$.note", "string"),
    ("city", "$.data.address.city", "string"),
    ("lat", "$.data.address.geo.lat", "double"),
    ("lon", "$.data.address.geo.lon", "double"),
    ("app_version", "$.meta.app.version", "string"),
    ("channel", "$.meta.app.channel", "string"),
]


def with_further_members(parsed: DataFrame, members: list[tuple[str, str, str]] = FURTHER_MEMBERS) -> DataFrame:
    """Parsed lines with more members of their JSON text; NULL where one is missing or of another type."""
    v = F.try_parse_json(stripped("line"))

    def member(path: str, kind: str) -> Column:
        wanted = "string" if kind == "string" else "number"
        return F.when(_json_type(_member(v, path)) == wanted, F.variant_get(v, path, kind))

    return parsed.select("*", *[member(path, kind).alias(name) for name, path, kind in members])


def recovered_events(quarantined: DataFrame) -> DataFrame:
    """Flat events from quarantined lines whose payload is a list of customer arrays, one for each array.

    The line has to name its event like a valid one: id, aggregate_id and type are strings.
    """
    v = F.try_parse_json(stripped("line"))
    named = quarantined.select(
        "line_id",
        "line",
        *[_string_member(v, f"$.{c}").alias(c) for c in ("id", "aggregate_id", "type")],
        parse_event_time(_string_member(v, "$.timestamp")).alias("event_timestamp"),
    ).where(F.col("id").isNotNull() & F.col("aggregate_id").isNotNull() & F.col("type").isNotNull())
    return explode_payload(named, keep=("id", "aggregate_id", "type", "event_timestamp"))


def member_paths(lines: DataFrame, unprobed_depth: int = 8) -> DataFrame:
    """Every (line, member path, JSON type) of the valid JSON-object lines.

    Paths join member names with '.', and add '[]' for array elements. Each
    step explodes the objects (as maps) and arrays of the previous level; the
    plan is built for ``unprobed_depth`` levels outright, and deeper levels
    are added only while an emptiness probe finds containers left, so every
    member of even the deepest line is reported.
    """
    v = F.try_parse_json(stripped("line"))
    roots = lines.where(strict_json_object(F.col("line"))).select("line_id", "source_file", F.lit("").alias("path"), v.alias("v"))
    levels = []
    frontier = roots
    while True:
        kind = F.schema_of_variant("v")
        members = F.map_entries(F.variant_get("v", "$", "map<string,variant>"))
        elements = F.transform(
            F.variant_get("v", "$", "array<variant>"),
            lambda x: F.struct(F.lit(None).cast("string").alias("key"), x.alias("value")),
        )
        children = F.when(kind.startswith("OBJECT"), members).otherwise(elements)
        kids = frontier.select(
            "line_id",
            "source_file",
            "path",
            kind.startswith("ARRAY").alias("_arr"),
            F.explode(children).alias("_kv"),
        ).select("line_id", "source_file", "path", "_arr", "_kv.key", "_kv.value")
        child_path = F.when(F.col("_arr"), F.concat(F.col("path"), F.lit("[]"))).otherwise(
            F.when(F.col("path") == "", F.col("key")).otherwise(F.concat_ws(".", F.col("path"), F.col("key")))
        )
        step = kids.select("line_id", "source_file", child_path.alias("path"), F.col("value").alias("v"))
        levels.append(step.select("line_id", "source_file", "path", _json_type(F.col("v")).alias("json_type")))
        frontier = step.where(F.schema_of_variant("v").startswith("OBJECT") | F.schema_of_variant("v").startswith("ARRAY"))
        if len(levels) >= unprobed_depth and frontier.isEmpty():
            break
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Per source file: lines in which each member path occurs with each JSON type."""
    paths = member_paths(lines).distinct()
    counts = paths.groupBy("source_file", "path", "json_type").agg(F.count(F.lit(1)).alias("lines"))
    invalid = (
        lines.where(~strict_json_object(F.col("line")))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("source_file", F.lit("<invalid>").alias("path"), F.lit(None).cast("string").alias("json_type"), "lines")
    )
    return counts.unionByName(invalid)
