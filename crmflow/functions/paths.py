"""Facts read from a landed file's path.

Exports land as ``crm/<entity>/<yyyyMMdd>/<HHmmss>.json``. The folder date and
file time are kept as text exactly as written (not validated), and ``''``
marks a path without them, so undated backfill files form their own group.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_SUFFIX = ".json"
# First path segment made of exactly eight digits: the export's folder date.
DATE_SEGMENT_PATTERN = r"(?:^|/)(\d{8})(?:/|$)"
# A file name of exactly six digits plus '.json': the export's file time.
TIME_STEM_PATTERN = r"(?:^|/)(\d{6})\.json$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_record_file(path) -> Column:
    """True for objects that hold records: names ending in '.json'."""
    return _c(path).endswith(RECORD_SUFFIX)


def partition_date(path) -> Column:
    """Folder date text of the first 8-digit path segment, '' if none."""
    return F.regexp_extract(_c(path), DATE_SEGMENT_PATTERN, 1)


def partition_time(path) -> Column:
    """File time text of a 6-digit '.json' file name, '' otherwise."""
    return F.regexp_extract(_c(path), TIME_STEM_PATTERN, 1)


def partition_day(path) -> Column:
    """Folder date as a DATE when it is a real calendar date, else NULL."""
    d = partition_date(path)
    return F.when(d != "", F.try_to_date(d, "yyyyMMdd"))


def decoded_file_path() -> Column:
    """The scanned file's path as plain text (``_metadata.file_path`` is percent-encoded).

    '+' is protected before decoding so that it stays a literal '+'.
    """
    raw = F.col("_metadata.file_path")
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def file_path_below(root: str) -> Column:
    """Path of the scanned file relative to the landing ``root``, decoded to plain text.

    ``_metadata.file_path`` is a percent-encoded URI; spaces and '+' in folder
    names come back literally after decoding ('+' is protected first). The
    scheme and authority are ignored, so ``/land``, ``file:/land`` and
    ``abfss://c@acct.dfs.core.windows.net/land`` all name the same root.
    """
    decoded = decoded_file_path()
    root_path = urlparse(root).path.rstrip("/") if root else ""
    if not root_path:
        return decoded
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/]*)?\Q" + root_path + r"\E/(.*)$"
    rel = F.regexp_extract(decoded, pattern, 1)
    return F.when(rel != "", rel).otherwise(decoded)
