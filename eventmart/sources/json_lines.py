"""Raw JSON event lines: schema inference and parsing with a declared schema."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.text import stripped


#: Quoted and plain member names, which stay, and the type names that a column cannot have.
_SCHEMA_PART = re.compile(r"`(?:[^`]|``)*`|\w+: |OBJECT<>|OBJECT<|VARIANT|VOID")
_COLUMN_TYPE = {"OBJECT<>": "STRING", "OBJECT<": "STRUCT<", "VARIANT": "STRING", "VOID": "STRING"}


def scan_json_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Parse JSON text with a schema inferred from all of the data; each row gives one row.

    Every member found anywhere becomes a column. Members whose types conflict
    are kept as JSON text. Text that is not exactly one JSON object, blank text
    included, is kept in ``_corrupt_record`` with all members NULL.
    """
    text = F.col(text_col)
    whole = F.coalesce(strict_json_object(text), F.lit(False))
    found = lines.where(whole).agg(F.schema_of_variant_agg(F.try_parse_json(stripped(text)))).first()[0]
    bad = F.when(~whole, text).alias("_corrupt_record")
    if not found or not found.startswith("OBJECT<") or found == "OBJECT<>":
        return lines.select(bad)
    schema = _SCHEMA_PART.sub(lambda part: _COLUMN_TYPE.get(part[0], part[0]), found)
    return lines.select(F.from_json(F.when(whole, text), schema).alias("_members"), bad).select("_members.*", "_corrupt_record")


# A JSON string literal, with escapes; written as an unrolled loop with
# possessive quantifiers so long strings do not recurse in the regex engine.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def strict_json_object(text: Column) -> Column:
    """True when the trimmed text is exactly one JSON object.

    Spark's JSON readers stop at the end of the first value and ignore what
    follows (``{"a":1}}`` parses), so after the parse succeeds the structure is
    checked with string literals removed: brackets balance and no value starts
    right after a closing bracket.
    """
    t = stripped(text)
    v = F.try_parse_json(t)
    bare = F.regexp_replace(t, _JSON_STRING, '""')

    def count(ch: str) -> Column:
        return F.length(bare) - F.length(F.replace(bare, F.lit(ch), F.lit("")))

    # As the only element of an array, the text may not hold a second value after a comma.
    alone = F.size(F.variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))), "$", "array<variant>")) == 1
    return (
        v.isNotNull()
        & F.coalesce(alone, F.lit(False))
        & F.schema_of_variant(v).startswith("OBJECT<")
        & t.endswith("}")
        & (count("{") == count("}"))
        & (count("[") == count("]"))
        & ~bare.rlike(r"[\}\]]\s*[^\s,\]\}]")
    )
