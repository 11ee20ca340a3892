"""Join helpers: a broadcast guarded by a measured size bound, and a
null-safe anti-join used by the incremental loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes above which a "small" side is joined by shuffle instead of broadcast.
# A postcode lookup of a whole city or a station table stays far below it.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# What a column of fixed width, or the place of a text, takes in a row.
FIELD_BYTES = 16


def measured_bytes(df: DataFrame) -> int:
    """Size of a table of texts and fixed-width values, summed on the executors."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    width = sum(texts, F.lit(FIELD_BYTES * len(df.columns)).cast("bigint"))
    return df.agg(F.sum(width)).first()[0] or 0


def broadcast_if_small(small: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Hint ``small`` for broadcast only after measuring it.

    The measurement runs over ``small`` as projected by the caller (a small
    job for reference tables or per-station aggregates). Above ``max_bytes``
    the side is returned unhinted and Spark shuffles both sides; adaptive
    execution then still splits skewed keys.
    """
    if max_bytes is None:
        max_bytes = DEFAULT_BROADCAST_BYTES
    return F.broadcast(small) if measured_bytes(small) <= max_bytes else small


def null_safe_anti_join(left: DataFrame, right_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose ``keys`` equal (a null matching a null) no row of
    ``right_keys``. Duplicates within ``left`` all survive."""
    r = right_keys.select(*[F.col(k).alias(f"__k_{k}") for k in keys]).dropDuplicates()
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")
