"""CSV line expressions: parsing a line into the five song fields, writing
fields back as CSV text, and checking a line's structure.

Parsing uses Spark's CSV reader (``from_csv``) with double-quote quoting and
doubled quotes as the escape: a comma separates fields, a field that starts
with a quote runs to the next lone quote, a quote inside an unquoted field is
literal, a quote that never closes takes the rest of the line, spaces are kept,
an empty or quoted-empty field is null, missing fields are null and fields
past the fifth are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunefeed.config import RAW_SONG_SCHEMA

# Reader options: quote and escape are both '"', so "" inside quotes is one
# quote and a backslash is an ordinary character. PERMISSIVE pads short rows
# with nulls and drops extra fields.
CSV_READ_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


# A quoted field that closes, with whatever stands before the next comma; a
# quoted field that never closes; a field without an opening quote.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"[^,]*+'
_OPEN = '"[^"]*+(?:""[^"]*+)*+$'
_PLAIN = '[^",][^,]*+|'

# The first five fields of a line, and a line whose last of up to five fields
# is nothing but an opening quote.
_FIVE_FIELDS = f"(?s)^(?:(?:{_QUOTED}|{_OPEN}|{_PLAIN})(?:,|$)){{1,5}}"
_LONE_QUOTE = f'(?s)^((?:(?:{_QUOTED}|{_PLAIN}),){{0,4}})"$'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_csv(line: Column | str, schema: str = RAW_SONG_SCHEMA) -> Column:
    """Parse a CSV line into a struct of the schema's string fields.

    Expand the struct with ``inline(array(...))`` (see
    ``operators.records.parse_lines``) rather than selecting its fields one
    by one: the optimizer would otherwise copy the parser into every
    projection and filter that reads a field.

    The line is cut after its fifth field first, as Spark's reader refuses
    very wide lines, and a lone opening quote at its end counts as empty.
    """
    fields = F.regexp_extract(_col(line), _FIVE_FIELDS, 0)
    fields = F.when(fields.endswith('"'), F.regexp_replace(fields, _LONE_QUOTE, "$1")).otherwise(fields)
    return F.from_csv(fields, schema, CSV_READ_OPTIONS)


def csv_field(c: Column | str) -> Column:
    """One field as CSV text for publishing.

    CR and LF inside the field become spaces first, so one record stays one
    line. Null becomes the empty string; a field holding a comma or a double
    quote is wrapped in quotes with inner quotes doubled; any other field is
    written exactly.
    """
    flat = F.translate(_col(c), "\r\n", "  ")
    quoted = F.concat(F.lit('"'), F.replace(flat, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(flat.isNull(), F.lit(""))
        .when(flat.contains(",") | flat.contains('"'), quoted)
        .otherwise(flat)
    )


def csv_record(*cols: Column | str) -> Column:
    """Join fields into one CSV line (no header, no line break)."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])


# A closed quoted field at the start of a field: an opening quote, then
# anything but a quote or a doubled quote (possessively, so a doubled quote
# at the end cannot be split into a closing quote), then the closing quote.
_CLOSED_QUOTED = '(^|,)"(?:[^"]|"")*+"'
# Whatever quote is still at the start of a field never closes and takes the
# rest of the line.
_UNCLOSED_QUOTED = '(?s)(^|,)".*$'


def csv_structure(line: Column | str) -> Column:
    """Structure of a CSV line: struct(field_count INT, unclosed_quote BOOLEAN).

    field_count is one plus the commas outside quoted fields; unclosed_quote
    tells whether a quoted field reaches the end of the line without closing.
    """
    line = _col(line)
    closed = F.regexp_replace(line, _CLOSED_QUOTED, "$1Q")
    settled = F.regexp_replace(closed, _UNCLOSED_QUOTED, "$1U")
    commas = F.length(settled) - F.length(F.replace(settled, F.lit(","), F.lit("")))
    return F.struct(
        (commas + 1).cast("int").alias("field_count"),
        (settled != closed).alias("unclosed_quote"),
    )
