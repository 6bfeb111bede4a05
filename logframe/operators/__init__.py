"""DataFrame operators: filters, joins, aggregates, windows, orderings, reshaping and calendars."""

from logframe.operators.aggregates import (
    approx_distinct,
    approx_quantiles,
    distinct_keys,
    distinct_values,
    global_sum,
    group_collect_list,
    group_concat_pairs,
    group_count_value,
    group_mean,
    group_mean_count,
    pivot_first,
    threshold_ratios,
)
from logframe.operators.columns import cast_columns
from logframe.operators.calendar import backfill_days, daily_spine, day_spine, hourly_spine, target_days
from logframe.operators.filters import (
    drop_missing,
    filter_columns_differ,
    filter_contains,
    filter_contains_any,
    filter_integer_strings,
    filter_isin,
    filter_like,
    filter_null,
    filter_sql,
    matching_values,
)
from logframe.operators.joins import join_anti, join_inner, join_lookup, join_multi_key, join_semi
from logframe.operators.json_schema import infer_json_fields, infer_json_schema
from logframe.operators.ordering import lag_diff, limit_rows, sort_with_position, top_k
from logframe.operators.reshape import explode_array, explode_map
from logframe.operators.windows import (
    latest_per_key,
    number_rows,
    partition_count,
    rank_label,
    top_n_complete_rows,
    top_n_per_group,
)

__all__ = [name for name in dir() if not name.startswith("_")]
