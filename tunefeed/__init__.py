"""tunefeed: a Spark-native song-records feed.

CSV objects are listed in a landing bucket, packed into blocks of CSV lines
and published to a topic. A consumer decodes, parses, cleans and validates
those lines with built-in DataFrame expressions, stores every micro-batch as
a partition of a catalog table, and reports songs per year after each batch.
Around that core sit data-quality reports, catalogue maintenance jobs and
analytics over the same records.

Subpackages:

* ``functions`` -- column expressions (decoding, CSV, years, names, URLs).
* ``operators`` -- DataFrame -> DataFrame transformations built from them.
* ``sources``   -- tables, object listings, CSV objects and topics.
* ``streaming`` -- Structured Streaming jobs (ingest, windows, state).
* ``plans``     -- complete jobs that read the feed's tables and return results.
"""

__version__ = "0.1.0"
