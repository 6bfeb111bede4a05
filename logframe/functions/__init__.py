"""Column expressions over log fields."""

from logframe.functions.arith import equality_flag, quotient_remainder
from logframe.functions.nested import map_value, nested_field, parse_json, promote_json_fields
from logframe.functions.tags import first_tag_containing, flag_label, pattern_flag, regex_extract_tag
from logframe.functions.text import (
    concat_columns,
    integer_text_roundtrips,
    replace_sentinel,
    split_item,
    strict_long,
    substring_chars,
)

__all__ = [
    "concat_columns",
    "equality_flag",
    "first_tag_containing",
    "flag_label",
    "integer_text_roundtrips",
    "map_value",
    "nested_field",
    "parse_json",
    "pattern_flag",
    "promote_json_fields",
    "quotient_remainder",
    "regex_extract_tag",
    "replace_sentinel",
    "split_item",
    "strict_long",
    "substring_chars",
]
