"""Exact rows at given positions of a global order, without sorting the table.

Cutting a table into quantiles only needs the few rows where one tile ends. Each is found by narrowing:
an approximate percentile, which every task computes over its own rows, gives bounds around the position, one
exact count of the rows below and within them confirms that, and the search goes on between the bounds.
Many rows with one value are told apart by their ids in the same way. All positions of all
orders are narrowed in the same passes, two for each step, and a step leaves about a thousandth of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000  # of the percentiles: ranks are off by about one in so many rows
FEW_ROWS = 20_000  # so many rows of one search are fetched and sorted
MAX_ROUNDS = 40


@dataclass
class _Search:
    order: str
    position: int  # from 0, within the rows of ``among``
    rows: int
    among: Column
    tied: bool = False  # all rows have one value, and the ids decide
    margin: float = 2.0 / ACCURACY
    found: tuple | None = None

    def column(self, key: str) -> Column:
        return F.col(key if self.tied else self.order)


def keys_at(df: DataFrame, orders: list[str], key: str, positions: dict[str, list[int]], few_rows: int = FEW_ROWS) -> dict[str, list[tuple]]:
    """For each column of ``orders``, the (value, key) at each of its ``positions`` (from 0) when sorted by both.

    The order columns and the unique ``key`` are numbers without NULLs. ``df`` is read several times, so
    it should be stored.
    """
    rows = df.count()
    searches = [_Search(order, at, rows, F.lit(True)) for order in orders for at in positions[order]]
    for _ in range(MAX_ROUNDS):
        for s in searches:
            if s.found is None and s.rows <= few_rows:
                s.found = sorted(map(tuple, df.where(s.among).select(s.order, key).collect()))[s.position]
        live = [s for s in searches if s.found is None]
        if not live:
            return {order: [s.found for s in searches if s.order == order] for order in orders}
        shares = [[min(max((s.position + 0.5) / s.rows + sign * s.margin, 0.0), 1.0) for sign in (-1, 1)] for s in live]
        bounds = df.agg(*(F.percentile_approx(F.when(s.among, s.column(key)), share, ACCURACY).alias(str(i))
                          for i, (s, share) in enumerate(zip(live, shares, strict=True)))).first()
        within = [s.among & s.column(key).between(F.lit(low), F.lit(high)) for s, (low, high) in zip(live, bounds, strict=True)]
        counts = df.agg(*(F.struct(F.count_if(s.among & (s.column(key) < F.lit(low))), F.count_if(inside)).alias(str(i))
                          for i, (s, inside, (low, _)) in enumerate(zip(live, within, bounds, strict=True)))).first()
        for s, inside, (low, high), (below, count) in zip(live, within, bounds, counts, strict=True):
            if not below <= s.position < below + count:
                s.margin *= 10  # the percentile was further off than it promises
            else:
                s.among, s.position, s.rows = inside, s.position - below, count
                s.tied = s.tied or low == high
    raise RuntimeError(f"no exact position after {MAX_ROUNDS} rounds; are the keys unique?")


def tile_ends(rows: int, tiles: int) -> list[int]:
    """Last position (from 0) of each tile but the last, as SQL ``ntile`` deals rows; empty tiles are left out."""
    size, larger = divmod(rows, tiles)
    ends = [(tile + 1) * size + min(tile + 1, larger) - 1 for tile in range(tiles - 1)]
    return [end for end in ends if end < rows - 1] if size else list(range(rows - 1))


def with_tiles(df: DataFrame, orders: list[str], key: str, tiles: int) -> DataFrame:
    """Add ``<order>_tile``, the SQL ``ntile`` of each row by ascending (order, key), for every column of ``orders``.

    A row's tile follows from the rows where tiles end, so no row moves."""
    ends = tile_ends(df.count(), tiles)
    cuts = keys_at(df, orders, key, {order: ends for order in orders})
    types = dict(df.dtypes)

    def after(order: str, cut: tuple) -> Column:
        value, last = (F.lit(x).cast(types[c]) if isinstance(x, (Decimal, int, float)) else F.lit(x) for x, c in zip(cut, (order, key), strict=True))
        return ((F.col(order) > value) | ((F.col(order) == value) & (F.col(key) > last))).cast("int")

    return df.withColumns({f"{order}_tile": sum((after(order, cut) for cut in cuts[order]), F.lit(1)) for order in orders})
