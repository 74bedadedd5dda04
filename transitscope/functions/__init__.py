"""Column expressions used by the readers and the spatial operators. All run inside the JVM."""

from transitscope.functions.geo import haversine_km, in_box, sq_deg_dist
from transitscope.functions.text import (
    all_digits,
    clean_bike_line,
    field_count,
    is_integer,
    is_number,
    split_fields,
    to_double,
)

__all__ = [
    "all_digits",
    "clean_bike_line",
    "field_count",
    "haversine_km",
    "in_box",
    "is_integer",
    "is_number",
    "split_fields",
    "sq_deg_dist",
    "to_double",
]
