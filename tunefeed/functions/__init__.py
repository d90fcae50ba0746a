"""Column expressions of the feed. All are built-in Spark expressions, so they
stay inside whole-stage code generation and need no Python worker."""

from tunefeed.functions.text import (
    decode_utf8,
    nfkc,
    norm_name,
    norm_theme,
    norm_title_form,
    tsv_safe,
    trim_space,
)
from tunefeed.functions.years import (
    clean_year,
    current_year,
    decade_of,
    year_shape,
    year_value,
)
from tunefeed.functions.csvline import (
    csv_field,
    csv_record,
    csv_structure,
    parse_csv,
)
from tunefeed.functions.validation import is_valid_record, rejection_reason
from tunefeed.functions.urls import track_link

__all__ = [
    "clean_year",
    "csv_field",
    "csv_record",
    "csv_structure",
    "current_year",
    "decade_of",
    "decode_utf8",
    "is_valid_record",
    "nfkc",
    "norm_name",
    "norm_theme",
    "norm_title_form",
    "parse_csv",
    "rejection_reason",
    "track_link",
    "trim_space",
    "tsv_safe",
    "year_shape",
    "year_value",
]
