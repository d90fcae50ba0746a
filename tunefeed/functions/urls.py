"""Streaming-service track ids in the records' URL field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunefeed.functions.text import trim_space

# A track id is exactly 22 ASCII letters or digits.
TRACK_ID_PATTERN = r"^[A-Za-z0-9]{22}\z"
# Prefix of the URI form of a track link.
TRACK_URI_PREFIX = "listen:track:"


def track_link(url: Column | str) -> Column:
    """struct(form STRING, track_id STRING) for a URL; null for a null URL.

    After trimming white space: ``web`` when the text starts with http:// or
    https:// and contains /track/ (the id follows the last /track/, up to any
    ? or #); ``uri`` when it starts with listen:track: (the id is the rest);
    otherwise ``invalid``. A candidate that is not a 22-character id gives a
    null track_id and the form ``invalid``.
    """
    u = trim_space(F.col(url) if isinstance(url, str) else url)
    is_web = u.rlike("^https?://") & u.contains("/track/")
    is_uri = u.startswith(TRACK_URI_PREFIX)
    candidate = (
        F.when(is_web, F.regexp_extract(u, "(?s)^.*/track/([^?#]*)", 1))
        .when(is_uri, F.substring(u, len(TRACK_URI_PREFIX) + 1, 1 << 30))
    )
    track_id = F.when(candidate.rlike(TRACK_ID_PATTERN), candidate)
    form = (
        F.when(track_id.isNull(), F.lit("invalid"))
        .when(is_web, F.lit("web"))
        .otherwise(F.lit("uri"))
    )
    return F.when(u.isNotNull(), F.struct(form.alias("form"), track_id.alias("track_id")))
