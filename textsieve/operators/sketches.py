"""One-pass approximate summaries with bounded error, for very large tables.

Each uses a mergeable sketch aggregate, so every task summarises its own rows
and only the small sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def approx_top_items(df: DataFrame, item_col: str, k: int = 20,
                     max_items_tracked: int = 10_000) -> DataFrame:
    """``(rank, item, n_est)`` of the ``k`` most frequent items.

    A frequent-items sketch tracking ``max_items_tracked`` counters bounds
    each count's error by a few parts in ``max_items_tracked`` of the total.
    """
    sketch = F.expr(f"approx_top_k(`{item_col}`, {k}, {max_items_tracked})").alias("top")
    items = df.agg(sketch).select(F.inline("top")).select(
        F.col("item").alias(item_col), F.col("count").cast("long").alias("n_est"))
    ranked = items.orderBy(F.desc("n_est"), F.asc(item_col)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_est"), F.asc(item_col)))
    return ranked.select(rank.cast("int").alias("rank"), item_col, "n_est")


def approx_quantiles(values: Column, probs: list[float], accuracy: int = 10_000) -> Column:
    """Values at the given ranks; rank error at most ``1 / accuracy`` of the count."""
    return F.percentile_approx(values, F.array(*[F.lit(p) for p in probs]), accuracy)


def approx_distinct(values: Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(values, rsd)
