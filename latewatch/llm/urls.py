"""URL host and path extraction. Ports, credentials and escapes are not stripped or decoded."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the lowercased text from the first ``://`` to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if there is no host component."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
