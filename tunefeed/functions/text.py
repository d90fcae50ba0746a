"""Text expressions: byte decoding, Unicode normal forms and TSV safety."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invisible characters dropped from names: zero-width space, zero-width
# non-joiner, zero-width joiner and the byte-order mark.
INVISIBLE_CHARS = "​‌‍﻿"

# Characters treated as white space when names are trimmed and collapsed:
# the Unicode white-space set (with U+00A0) plus the ASCII separators
# U+001C to U+001F, matching Python's str.isspace.
WHITESPACE_CODES = (
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITESPACE_CHARS = "".join(chr(c) for c in WHITESPACE_CODES)


def _char_class(codes) -> str:
    """Body of a regex character class, consecutive code points as ranges."""
    runs: list[list[int]] = []
    for c in sorted(codes):
        if runs and c == runs[-1][1] + 1:
            runs[-1][1] = c
        else:
            runs.append([c, c])
    return "".join(f"\\u{a:04x}" if a == b else f"\\u{a:04x}-\\u{b:04x}" for a, b in runs)


WHITESPACE_CLASS = _char_class(WHITESPACE_CODES)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Bytes to text; each maximal invalid byte subsequence becomes U+FFFD.

    Null stays null and empty bytes give the empty string.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def trim_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, U+00A0 included."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def collapse_space(c: Column | str) -> Column:
    """Turn every run of white space into one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), f"[{WHITESPACE_CLASS}]+", " "))


def nfkc(c: Column | str) -> Column:
    """Unicode NFKC normal form, computed in the JVM by ICU.

    Spark ships ICU for its collations; ``reflect`` calls its static
    compatibility composer, so no Python worker is involved. Null stays null.
    """
    c = _col(c)
    return F.when(
        c.isNotNull(),
        F.reflect(
            F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(True)
        ),
    )


def norm_name(c: Column | str) -> Column:
    """Normal form of an artist or title used to group spellings.

    NFKC, then the locale-independent lower-case mapping, then the invisible
    characters removed, then white-space runs collapsed to one space and the
    ends trimmed. The caller decides what to do with an empty result.
    """
    lowered = F.lower(nfkc(c))
    visible = F.regexp_replace(lowered, f"[{INVISIBLE_CHARS}]", "")
    return collapse_space(visible)


def norm_title_form(c: Column | str) -> Column:
    """Title form for near-duplicate matching.

    NFKC and lower case, then everything but letters, digits and white space
    removed, then white space collapsed and trimmed.
    """
    lowered = F.lower(nfkc(c))
    kept = F.regexp_replace(lowered, f"[^\\p{{L}}\\p{{N}}{WHITESPACE_CLASS}]", "")
    return collapse_space(kept)


def norm_theme(c: Column | str) -> Column:
    """Theme label: U+200B removed, white space trimmed, lower-cased.

    A null or blank theme gives null, which callers keep as its own group.
    """
    t = F.lower(trim_space(F.regexp_replace(_col(c), "​", "")))
    return F.when(t != "", t)


def tsv_safe(c: Column | str) -> Column:
    """Replace tab, CR and LF by a space so a value cannot split a TSV line."""
    return F.translate(_col(c), "\t\r\n", "   ")
