"""Shard assignment using consistent hashing with virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). An *arc*
is the hash range that ends at a virtual node. All rows in an arc share the same clockwise probe
sequence, so overflow can be resolved from per-arc row counts, regardless of table size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from quayside.functions.literals import create_literal_df
from quayside.sources.parquet import read_table

MIN_CELLS = 4096


class Quota(NamedTuple):
    """Allocation of ``n_rows`` rows of an arc, starting at ``first_rank``, to a shard, starting at ``first_slot``."""

    arc: int
    first_rank: int
    n_rows: int
    shard: int
    first_slot: int


def build_hash_ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the sorted ``(position, shard)`` of every virtual node. Adding a shard does not move existing nodes."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(),
            signed=True,
        )

    return sorted(
        (hash_node(shard, node), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard. With no slack, the capacities sum to exactly ``n_rows``."""
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def allocate_quotas(
    arc_sizes: Mapping[int, int], owners: Sequence[int], capacity: Sequence[int]
) -> Iterator[Quota]:
    """Allocate each arc's rows to its own node's shard, overflowing to successive nodes clockwise.

    Each quota exhausts an arc or fills a shard, so the number of quotas is at most arcs plus shards.
    """
    pending, shard_loads = dict(sorted(arc_sizes.items())), [0] * len(capacity)
    for hop in count():
        for arc, n_remaining in pending.items():
            shard = owners[(arc + hop) % len(owners)]
            if n_allocated := min(n_remaining, capacity[shard] - shard_loads[shard]):
                yield Quota(
                    arc,
                    arc_sizes[arc] - n_remaining,
                    n_allocated,
                    shard,
                    shard_loads[shard],
                )
                shard_loads[shard] += n_allocated
                pending[arc] -= n_allocated
        pending = {
            arc: n_remaining for arc, n_remaining in pending.items() if n_remaining
        }
        if not pending:
            return


def _with_arc(df: DataFrame, node_positions: Sequence[int]) -> DataFrame:
    """Add an ``arc`` column with the index of the first virtual node at or after each ``position``.

    This is a binned range join. The ring is divided into equal-width sectors, roughly one per node. Rows
    are equi-joined on sector, so each is compared only with the arcs (about two) that overlap its sector.
    """
    shift = 64 - len(node_positions).bit_length()
    starts = [-(2**63), *(position + 1 for position in node_positions)]
    ends = [*node_positions, 2**63 - 1]
    sector_arcs = [
        (sector, start, end, arc % len(node_positions))
        for arc, (start, end) in enumerate(zip(starts, ends))
        for sector in range(start >> shift, (end >> shift) + 1)
    ]
    sectors_df = create_literal_df(
        df.sparkSession, sector_arcs, "sector bigint, start bigint, end bigint, arc int"
    )
    in_sector = shiftright("position", shift) == col("sector")
    join_condition = in_sector & col("position").between(col("start"), col("end"))
    return df.join(broadcast(sectors_df), join_condition).select(*df.columns, "arc")


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    *,
    id_columns: Sequence[str] = ("doc_id",),
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    A row is assigned to the first virtual node clockwise from the hash of its ``key`` whose shard has
    spare capacity. With no ``slack``, shard sizes differ by at most one row. Otherwise a shard may exceed
    the mean size by that fraction, and fewer rows are reassigned when rows or shards are added.

    Rows are counted and then shuffled once for ranking within their arc, so the input must be
    deterministic. Large arcs are salted into cells by ``id_columns``, so a hot key is distributed
    across tasks and overflows like any other key. Collected and broadcast tables hold only a few rows
    per virtual node or cell, regardless of input size.

    Null keys are treated like any other key. Duplicate rows are retained in separate slots, and ties
    are broken by a row hash. All columns pass through unchanged, regardless of value size, except that
    an existing ``shard`` or ``slot`` column is replaced. Empty input returns an empty result.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual nodes must be positive, and slack must not be negative"
        )
    spark, df = df.sparkSession, df.drop("shard", "slot")
    node_positions, owners = zip(*build_hash_ring(n_shards, virtual_nodes))
    hashable_cols = [
        col("row")[name]
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(key).alias("position"),
        xxhash64(lit(0), *id_columns).alias("tie"),
    )
    hashed_df = _with_arc(hashed_df, node_positions)

    arc_sizes = dict(hashed_df.groupBy("arc").count().collect())
    n_rows = sum(arc_sizes.values())
    n_cells = max(MIN_CELLS, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    cells_per_arc = [
        (arc, math.ceil(size * n_cells / n_rows)) for arc, size in arc_sizes.items()
    ]
    hashed_df = hashed_df.join(
        broadcast(create_literal_df(spark, cells_per_arc, "arc int, n_cells int")),
        "arc",
    )
    hashed_df = hashed_df.withColumn("cell", pmod("tie", "n_cells"))

    cell_offset = F.sum("count").over(Window.partitionBy("arc").orderBy("cell")) - col(
        "count"
    )
    cells_df = (
        hashed_df.groupBy("arc", "cell")
        .count()
        .select("arc", "cell", cell_offset.alias("earlier_rows"))
    )
    cell_window = Window.partitionBy("arc", "cell").orderBy(
        "position", "tie", xxhash64(*hashable_cols)
    )
    ranked_df = hashed_df.withColumn("number", row_number().over(cell_window)).join(
        broadcast(cells_df), ["arc", "cell"]
    )

    quotas = list(
        allocate_quotas(
            arc_sizes, owners, compute_shard_capacities(n_rows, n_shards, slack)
        )
    )
    quota_schema = (
        "arc int, first_rank bigint, n_rows bigint, shard int, first_slot bigint"
    )
    offset = col("earlier_rows") + col("number") - 1 - col("first_rank")
    return (
        ranked_df.join(broadcast(create_literal_df(spark, quotas, quota_schema)), "arc")
        .filter((offset >= 0) & (offset < col("n_rows")))
        .select("row.*", "shard", (col("first_slot") + offset).alias("slot"))
    )


def write_shards(assigned_df: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet table partitioned by shard, with each file sorted by slot, and read it back."""
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
    return read_table(assigned_df.sparkSession, path, assigned_df.schema)
