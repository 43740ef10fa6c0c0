"""Find the connected components of a relation that is only evaluated within given groups.

Comparing all pairs in a group is quadratic and rarely needed, since members that are already
connected can be skipped. A small group is processed in one task, which returns one link per member.
A large group is split into blocks, with a small sample of members replicated to every block to
connect components across blocks. Only members left outside the group's largest component are then
compared with the whole group, in tiles. Candidate pairs are never materialised as rows, and no
connection is missed.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketloom.llm.batches import configure_workers
from marketloom.llm.tables import materialise_with_broadcast_hint
from marketloom.llm.tiles import TILE_COLUMNS, all_block_ids, block_id, assign_tiles
from marketloom.operators.components import connected_components
from marketloom.operators.joins import lookup_join
from marketloom.runtime import materialize

# Takes a member index and candidate indices, and returns a mask of the matching candidates.
Test = Callable[[int, np.ndarray], np.ndarray]
# Builds the predicate from the payloads of the members compared in one task.
PredicateFactory = Callable[[pa.Array], Test]

_MEMBERS_PER_PROBE = 16
_TILES_PER_BATCH = 1024


def link_within_groups(
    members: DataFrame, relation: PredicateFactory, block_weight: int
) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's smallest node.

    ``members`` has integer ``group`` and ``node`` columns, a ``payload`` for the relation, and the
    payload's in-memory size as ``weight``. A task holds at most about twice ``block_weight``. A node
    may belong to many groups. The input is read several times, so it should be materialised.
    """
    configure_workers(members.sparkSession)
    n_blocks = F.ceil(F.sum("weight") / block_weight).alias("blocks")
    large_groups = materialise_with_broadcast_hint(
        members.groupBy("group").agg(n_blocks).filter("blocks > 1")
    )
    is_replicated = (
        F.pmod(F.xxhash64("node", "blocks"), F.col("blocks") * _MEMBERS_PER_PROBE) == 0
    )
    block_ids = F.when(is_replicated, all_block_ids("blocks")).otherwise(
        F.array(block_id("blocks"))
    )
    block_members = (
        lookup_join(members, large_groups, "group")
        .fillna({"blocks": 1})
        .withColumn("block", F.explode(block_ids))
        .withColumns({"tile": F.xxhash64("group", "block"), "probe": F.lit(True)})
    )
    components = connected_components(
        _find_links(block_members, relation), "node", "root"
    )
    if large_groups.isEmpty():
        return components

    # Identify members by their component root so known connections are not tested again.
    labelled = lookup_join(
        lookup_join(members, large_groups, "group", "inner"),
        materialise_with_broadcast_hint(components),
        "node",
    )
    labelled = labelled.withColumn("root", F.coalesce("root", "node"))
    component_weights = labelled.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("group").agg(
        F.max(F.struct("weight", "root"))["root"].alias("main")
    )
    remaining_members = lookup_join(
        labelled, materialise_with_broadcast_hint(largest_components), "group"
    ).filter("root != main")
    probes, targets = assign_tiles(
        remaining_members.drop("main"), labelled, block_weight, block_weight
    )
    tile_members = (
        probes.withColumn("probe", F.lit(True))
        .unionByName(targets.withColumn("probe", F.lit(False)))
        .withColumns({"tile": F.xxhash64(*TILE_COLUMNS), "node": F.col("root")})
    )
    cross_component_links = materialize(
        _find_links(tile_members, relation, among_probes=False)
    )
    if cross_component_links.isEmpty():
        return components
    return connected_components(
        components.unionByName(cross_component_links), "node", "root"
    )


def _find_links(
    members: DataFrame, relation: PredicateFactory, among_probes: bool = True
) -> DataFrame:
    """Compare each tile's probes with later probes if ``among_probes``, else with non-probes."""
    tiles = members.select("tile", "probe", "node", "payload").repartition("tile")
    link_partition = partial(_link_partition, relation, among_probes)
    return tiles.sortWithinPartitions("tile").mapInArrow(
        link_partition, "node long, root long"
    )


def _link_partition(
    relation: PredicateFactory, among_probes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    links = (
        _link_tile(relation, among_probes, members) for members in _iter_tiles(batches)
    )
    for link_batch in batched(links, _TILES_PER_BATCH):
        yield pa.record_batch(
            list(np.concatenate(link_batch, axis=1)), ["node", "root"]
        )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile. The input batches must be sorted by tile."""

    def iter_tile_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            tile_ids = batch["tile"].to_numpy()
            bounds = [
                0,
                *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1).tolist(),
                len(tile_ids),
            ]
            yield from (
                (tile_ids[start], batch[start:end]) for start, end in pairwise(bounds)
            )

    for _, tile_slices in groupby(iter_tile_slices(), itemgetter(0)):
        first, *rest = (tile_slice for _, tile_slice in tile_slices)
        yield pa.concat_batches([first, *rest]) if rest else first


def _link_tile(
    relation: PredicateFactory, among_probes: bool, members: pa.RecordBatch
) -> np.ndarray:
    nodes = members["node"].to_numpy()
    is_probe = members["probe"].to_numpy(zero_copy_only=False)
    roots = nodes.copy()
    is_candidate = among_probes | ~is_probe
    predicate = relation(members["payload"])
    for probe in np.flatnonzero(is_probe):
        is_candidate[probe] = False
        candidates = np.flatnonzero(is_candidate & (roots != roots[probe]))
        if len(candidates) and len(matches := candidates[predicate(probe, candidates)]):
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.stack([nodes, roots])[:, nodes != roots]
