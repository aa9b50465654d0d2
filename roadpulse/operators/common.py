"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    latest: bool = False,
) -> DataFrame:
    """One row per key: the first row by ``order`` (or the last if ``latest``).

    Ascending order puts nulls last; for ``latest`` nulls count as lowest.
    The choice is one grouped ``min``/``max`` over a struct of the order
    columns, so it is computed with partial aggregation: each task reduces
    its own rows per key before the shuffle, and a key that holds a large
    share of all rows (a hot spot) costs one row per task, not a whole
    task of its own as a window over the key would.

    Returns the key columns followed by the order columns of the chosen
    row.  Rows that tie on every order column are interchangeable.
    """
    fields = []
    for i, name in enumerate(order):
        flag = F.col(name).isNotNull() if latest else F.col(name).isNull()
        fields += [flag.alias(f"_n{i}"), F.col(name).alias(f"_v{i}")]
    packed = F.struct(*fields)
    agg = F.max(packed) if latest else F.min(packed)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(
        *keys, *[F.col(f"_pick._v{i}").alias(name) for i, name in enumerate(order)]
    )
