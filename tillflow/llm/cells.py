"""Compare the members of groups of any size in tasks of bounded size.

A group is dealt into blocks; every pair of its blocks, and every block with
itself, is a cell. All members that meet in a cell are compared there and
nowhere else, so a large group becomes many tasks and no pair is written as
a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = ["group", "low_block", "high_block"]
PAIRS_AT_ONCE = 1 << 20


def deal(members: DataFrame, blocks: Column) -> DataFrame:
    """Send every member of a ``group`` to all cells of its block, sorted by cell and member.

    ``blocks`` says into how many blocks the member's group is cut at least;
    the next power of two makes groups with nearly the same members cut them
    alike. Adds ``block``, ``low_block`` and ``high_block``.
    """
    power = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(blocks, F.lit(1)).cast("double"))))
    cells = members.withColumn("blocks", power.cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("member"), "blocks").cast("int")
    )
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumn("low_block", F.least("block", "other")).withColumn("high_block", F.greatest("block", "other"))
    return cells.drop("blocks", "other").repartition(*CELL).sortWithinPartitions(*CELL, "member")


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no cell is cut: (rows, row numbers where cells begin, and the end)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        begins = _begins(batch)
        if held and _cell_at(held[-1], -1) != _cell_at(batch, 0):
            yield _joined(held)
            held = []
        if len(begins) > 1:
            cut = int(begins[-1])
            yield _joined([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield _joined(held)


def _begins(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    change = np.zeros(rows.num_rows, bool)
    change[:1] = True
    for name in CELL:
        values = rows.column(name).to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows.column(name).to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(change)


def _cell_at(batch: pa.RecordBatch, row: int) -> list:
    return [batch.column(name)[row].as_py() if row >= 0 else batch.column(name)[len(batch) + row].as_py() for name in CELL]


def _joined(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(parts)
    return table, np.append(_begins(table), table.num_rows)


def pairs(begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same cell, about ``PAIRS_AT_ONCE`` at a time."""
    end = np.repeat(begins[1:], np.diff(begins))
    at = np.arange(begins[-1])
    count = end - at - 1
    total = np.concatenate([[0], np.cumsum(count)])
    row = 0
    while row < len(at):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + PAIRS_AT_ONCE, "right")) - 1)
        left = np.repeat(at[row:stop], count[row:stop])
        right = left + 1 + np.arange(len(left)) - np.repeat(total[row:stop] - total[row], count[row:stop])
        yield left, right
        row = stop


def counts_here(rows: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs belong to this cell alone; pairs inside one block also meet in every cell of that block."""
    block, alone = rows["block"].to_numpy(), rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
    return alone[left] | (block[left] != block[right])


class Bridges:
    """The fewest links that join what the added pairs of rows join, over all cells together.

    A block's own cell sends one link for each member, to the smallest one it
    is joined with. A cell of two blocks sends links between what is already
    joined inside the blocks, so the links of a group grow with its members
    and not with its pairs.
    """

    def __init__(self, rows: pa.Table):
        self.block = rows["block"].to_numpy()
        self.alone = rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
        # Hub of every row by the pairs inside its block, and by those between blocks.
        self.inside, self.between = np.arange(len(self.block)), np.arange(len(self.block))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        near = self.block[left] == self.block[right]
        self.inside = _join(self.inside, left[near], right[near])
        self.between = _join(self.between, left[~near], right[~near])

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the rows to link them with."""
        row = np.arange(len(self.block))
        joined = _join(self.inside, row, self.between)
        hub = np.where(self.alone, self.inside, np.where(self.inside == row, joined, row))
        ends = np.flatnonzero(hub != row)
        return ends, hub[ends]


def _join(hub: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    row = np.arange(len(hub))
    return hubs(len(hub), np.concatenate([row, left]), np.concatenate([hub, right]))


def hubs(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the lowest node that the given links lead to."""
    hub = np.arange(size)
    while True:
        least = np.minimum(hub[left], hub[right])
        new = hub.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        np.minimum.at(new, hub[left], least)
        np.minimum.at(new, hub[right], least)
        new = new[new]
        if np.array_equal(new, hub):
            return hub
        hub = new
