"""URL form-encoding as a built-in expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_encode(value: Column) -> Column:
    """``application/x-www-form-urlencoded`` value: A-Z a-z 0-9 ``_ . - ~``
    kept, space as ``+``, every other UTF-8 byte as upper-case ``%XX``.

    Spark's ``url_encode`` keeps ``*`` and encodes ``~``; both are adjusted.
    """
    enc = F.url_encode(value)
    return F.replace(F.replace(enc, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))
