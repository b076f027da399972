"""Nested payload shapes: one-level flattening, envelope projection, array payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.text import stripped
from eventmart.sources.json_lines import strict_json_object


def flatten_struct(df: DataFrame, sep: str | None = None) -> DataFrame:
    """Flatten struct columns by one level.

    Plain columns come first in table order, then each struct's fields in
    order. Fields keep their own names unless ``sep`` is given, in which case
    they are prefixed with the parent's name. Arrays and maps (even of
    structs) are plain columns. A name clash raises ``ValueError`` instead of
    producing two columns of one name. The result is a single projection, so
    Spark prunes unused payload fields at the scan.
    """
    plain, nested = [], []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StructType):
            for child in field.dataType.fields:
                name = f"{field.name}{sep}{child.name}" if sep is not None else child.name
                nested.append((F.col(field.name).getField(child.name).alias(name), name))
        else:
            plain.append((F.col(f"`{field.name}`"), field.name))
    names = [n for _, n in plain + nested]
    seen: set[str] = set()
    for n in names:
        if n.lower() in seen:
            raise ValueError(f"flattening would produce two columns named {n!r}")
        seen.add(n.lower())
    return df.select(*[c for c, _ in plain + nested])


def event_envelope(events: DataFrame, payload: str = "data") -> DataFrame:
    """The aggregate id with the payload's fields expanded beside it."""
    return events.select("aggregate_id", f"{payload}.*")


# Positions of an array-shaped payload: birthdate, customer id, name.
ARRAY_PAYLOAD_FIELDS = ("birthdate", "customer_id", "name")


def explode_payload(lines: DataFrame, line_col: str = "line", id_col: str = "line_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per inner array of a JSON line whose ``data`` is an array of arrays.

    Each position is kept as text only when it is a JSON string; missing
    positions, nulls and other JSON types give NULL. Lines that are not JSON
    objects, or whose data is absent, empty, an object or has a non-array
    element, give no rows. Columns in ``keep`` follow the position. Parsing uses Spark's VARIANT functions, so the JSON
    is read once per line inside the JVM.
    """
    v = F.try_parse_json(stripped(line_col))
    data = F.variant_get(v, "$.data", "variant")
    inner = F.variant_get("_data", "$", "array<variant>")
    parsed = lines.where(strict_json_object(F.col(line_col))).select(F.col(id_col), *keep, data.alias("_data")).where(
        F.when(F.schema_of_variant("_data").startswith("ARRAY<"), F.forall(inner, lambda x: F.schema_of_variant(x).startswith("ARRAY<")))
    )
    exploded = parsed.select(F.col(id_col), *keep, F.posexplode(F.variant_get("_data", "$", "array<variant>")).alias("pos", "_inner"))

    def element(i: int):
        e = F.variant_get(F.col("_inner"), f"$[{i}]", "variant")
        return F.when(F.schema_of_variant(e) == "STRING", F.variant_get(e, "$", "string"))

    return exploded.select(
        F.col(id_col).cast("long").alias(id_col),
        F.col("pos").cast("int"),
        *keep,
        *[element(i).alias(name) for i, name in enumerate(ARRAY_PAYLOAD_FIELDS)],
    )
