"""Schema inference for a JSON text column, as an aggregate.

Each text is parsed into a ``VARIANT``; objects are turned into maps so that
every top-level key becomes a row, and ``schema_of_variant_agg`` merges the
value types per key with a partial aggregate. The merged variant type names
are then written in Spark's column-type notation with plain string functions,
all inside the job: no row, sample or schema passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logframe.functions._cols import as_col

# Variant type names and the column type each is reported as.
SCALAR_TYPES = (
    ("BIGINT", "bigint"),
    ("INT", "bigint"),
    ("SMALLINT", "bigint"),
    ("TINYINT", "bigint"),
    ("DOUBLE", "double"),
    ("FLOAT", "double"),
    ("STRING", "string"),
    ("BOOLEAN", "boolean"),
    ("VARIANT", "string"),
    ("DATE", "string"),
    ("TIMESTAMP", "string"),
)
# Holds where an even number of backticks follows, which is outside of quoted names.
UNQUOTED = r"(?=(?:[^`]*`[^`]*`)*[^`]*$)"


def variant_type_to_column_type(col) -> Column:
    """Rewrite a variant schema string (``OBJECT<a: BIGINT>``) as a column type (``struct<a:bigint>``).

    Fields that were NULL in every object (``VOID``) are dropped. Numbers written
    with a fraction, also a zero one, are decimals there and become ``double``, as
    do whole numbers too large for ``bigint``. Names in backticks may hold anything.
    """
    rules = [
        (r"(, )?(`([^`]|``)*`|[^<>,: `]+): VOID", ""),
        (r"<, ", "<"),
        (r"DECIMAL\(\d+,\d+\)", "double"),
        (r"OBJECT<", "struct<"),
        (r"ARRAY<", "array<"),
        *[(r"(?<=^|[<:] ?)" + variant_name + r"(?=$|[>,])", column_name) for variant_name, column_name in SCALAR_TYPES],
        (r"(?<=[:,]) ", ""),
    ]
    t = as_col(col)
    for pattern, replacement in rules:
        t = F.regexp_replace(t, pattern + UNQUOTED, replacement)
    return t


def infer_json_fields(df: DataFrame, col) -> DataFrame:
    """One row per top-level field seen with a non-NULL value: ``field``, ``type``.

    NULL texts, malformed text and JSON that is not an object are skipped.
    """
    # Only if the marker is found as the second element was all of the text read as the first.
    wrapped = F.try_parse_json(F.concat(F.lit("["), as_col(col), F.lit(',"_lf_end"]'))).try_cast("array<variant>")
    whole = df.select(wrapped.alias("_lf_v")).where((F.size("_lf_v") == 2) & (F.col("_lf_v")[1].try_cast("string") == "_lf_end"))
    entries = whole.select(F.explode(F.col("_lf_v")[0].try_cast("map<string,variant>")).alias("field", "_lf_value"))
    merged = entries.groupBy("field").agg(F.schema_of_variant_agg(F.col("_lf_value")).alias("_lf_t"))
    typed = merged.select("field", variant_type_to_column_type(F.col("_lf_t")).alias("type"))
    return typed.where(~F.col("type").isin("VOID", "struct<>"))


def infer_json_schema(df: DataFrame, col) -> str:
    """The merged schema of a JSON text column as a DDL string, ready for ``from_json``.

    Runs :func:`infer_json_fields` and brings back one short row per
    top-level field (bounded by the number of distinct keys, not by the data).
    """
    fields = sorted((r.field, r.type) for r in infer_json_fields(df, col).collect())
    return ", ".join(f"`{name.replace('`', '``')}` {dtype}" for name, dtype in fields)
