"""Column helpers for batch and streaming DataFrames."""

from roadpulse.functions.clock import (
    DAY_PARTS,
    HOUR_LABELS,
    HOUR_OF_LABEL,
    PARTS_OF_DAY,
    WEEKDAYS,
    clock_date,
    clock_text,
    clock_weekday,
    date_of,
    day_part_hours,
    hour_label,
    hour_of,
    hour_of_label,
    label_hour,
    local_epoch,
    time_of_day_hours,
    wall_clock_text,
    weekday_of_date,
    zone_wall_clock,
)
from roadpulse.functions.labels import (
    feature_struct,
    impact_scale,
    marker_class,
    marker_title,
    subtype_or_type,
    to_json_keep_nulls,
    upper_param,
)
from roadpulse.functions.parsing import decimal_or_null, integer_or_null, is_json_object, numbers_as_text

__all__ = [
    "DAY_PARTS",
    "HOUR_LABELS",
    "HOUR_OF_LABEL",
    "PARTS_OF_DAY",
    "WEEKDAYS",
    "clock_date",
    "clock_text",
    "clock_weekday",
    "date_of",
    "day_part_hours",
    "decimal_or_null",
    "feature_struct",
    "hour_label",
    "hour_of",
    "hour_of_label",
    "impact_scale",
    "integer_or_null",
    "is_json_object",
    "numbers_as_text",
    "label_hour",
    "local_epoch",
    "marker_class",
    "marker_title",
    "subtype_or_type",
    "time_of_day_hours",
    "to_json_keep_nulls",
    "upper_param",
    "wall_clock_text",
    "weekday_of_date",
    "zone_wall_clock",
]
