"""Access to nested records, maps and JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logframe.functions._cols import as_col


def nested_field(path: str, dtype: str | None = None) -> Column:
    """A struct field or map key by dotted path; NULL when any level is NULL.

    Map levels are looked up with ``getItem``, which gives NULL for an absent
    key instead of failing under ANSI mode.
    """
    parts = path.split(".")
    col = F.col(parts[0])
    for part in parts[1:]:
        col = col.getItem(part)
    return col.try_cast(dtype) if dtype else col


def map_value(col, key: str) -> Column:
    """Value of ``key`` in a map column; NULL for a NULL map or an absent key."""
    return as_col(col).getItem(key)


def parse_json(col, schema) -> Column:
    """JSON text to a struct with a fixed schema.

    Keys outside the schema are ignored; absent keys and JSON nulls give NULL
    fields. Text that is not exactly one JSON object gives NULL: cut-off text, text
    before or after the object, several objects, single-quoted strings. The parser
    ignores what follows a complete value, so the text is read as the first of two
    array elements: only if the second, a marker, is found was all of the text read.
    """
    wrapped = F.concat(F.lit("["), as_col(col), F.lit(',{"_lf_end":true}]'))
    parsed = F.from_json(wrapped, f"array<struct<{schema}, _lf_end boolean>>", {"allowSingleQuotes": "false"})
    # The parse is named once, inside an array, so that it also runs once.
    whole = F.filter(F.array(parsed), lambda found: (F.size(found) == 2) & F.get(found, F.lit(1)).getField("_lf_end"))
    return F.get(F.transform(whole, lambda found: F.get(found, F.lit(0)).dropFields("_lf_end")), F.lit(0))


def promote_json_fields(df, col, schema, fields, keep=()):
    """Parse a JSON text column once and lift the chosen top-level fields to columns.

    The parse happens in its own projection; building one ``from_json`` per
    field would parse every text once per field.
    """
    parsed = df.select(*keep, parse_json(col, schema).alias("_lf_json"))
    return parsed.select(*keep, *[F.col("_lf_json").getField(f).alias(f) for f in fields])
