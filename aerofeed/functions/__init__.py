"""Column-level functions: JSON typing, labels, coordinates and distances."""

from aerofeed.functions.columns import (access_label, category_label,
                                        great_circle_m, normalise_code,
                                        runway_count, split_coordinates,
                                        valid_point)
from aerofeed.functions.json import (decode_value, extract_json_fields,
                                     fields_to_json, json_kind, page_items,
                                     parse_document, typed)

__all__ = [
    "access_label", "category_label", "decode_value", "extract_json_fields",
    "fields_to_json", "great_circle_m", "json_kind", "normalise_code",
    "page_items", "parse_document", "runway_count", "split_coordinates",
    "typed", "valid_point",
]
