"""Connected components and PageRank as iterative joins, with each iteration materialized to shared storage."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillwatch.operators.frames import scalar_aggregate, union_by_name
from tillwatch.operators.joins import hash_lookup_join, lookup_join
from tillwatch.session import cached
from tillwatch.sinks.scratch import materialize

# Number of PageRank iterations planned as a single job, within which the shuffled edges are reused.
STEPS_PER_JOB = 4

# Up to this many nodes, the scores (16 bytes each) are broadcast and the edges are never shuffled.
BROADCAST_NODES = 1_000_000

# Larger graphs are partitioned into node blocks, with one tile of transitions (16 bytes each) per pair of blocks.
BLOCK_NODES = 4_000_000
TILE_TRANSITIONS = 16_000_000
TRANSITION_DTYPE = np.dtype([("origin", "<i4"), ("to", "<i4"), ("chance", "<f8")])

# ID of a virtual node that dangling nodes link to and that links to every node. It conserves probability mass
# without a global sum in each iteration, and preserves the relative scores of the real nodes.
HUB = -1


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected links (``a``, ``b``) with the smallest node of its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014), so a chain converges in roughly
    logarithmically many iterations and no node's adjacency list is ever collected in one task.
    """
    edges = links.filter(F.col("a") != F.col("b"))
    edges = edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and its other smaller neighbours, to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each distinct ``node``: its stationary probability in a random walk.

    With probability ``damping`` the walk follows an edge (``source``, ``target``) in proportion to its
    ``weight``; otherwise, and from dangling nodes, it teleports to a random node. Iterates until every score
    converges to within the relative ``tolerance``. The edges are read several times.
    """
    indexed_nodes = materialize(
        nodes.select("node", F.monotonically_increasing_id().alias("origin"))
    )
    count = indexed_nodes.count()
    if count == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    if count <= BROADCAST_NODES:
        scores = _page_rank_broadcast(
            _transition_probabilities(indexed_nodes, edges, count),
            count,
            damping,
            tolerance,
        )
    else:
        num_tiles = max(
            nodes.sparkSession.sparkContext.defaultParallelism,
            edges.count() / TILE_TRANSITIONS,
        )
        num_blocks = max(round(math.sqrt(num_tiles)), math.ceil(count / BLOCK_NODES))
        block = F.pmod(F.xxhash64("node"), F.lit(num_blocks))
        offset = (
            F.row_number()
            .over(Window.partitionBy(block).orderBy("origin"))
            .cast("long")
            - 1
        )
        indexed_nodes = materialize(
            indexed_nodes.withColumn("origin", offset * num_blocks + block)
        )
        scores = _page_rank_tiled(
            indexed_nodes,
            _transition_probabilities(indexed_nodes, edges, count),
            num_blocks,
            count,
            damping,
            tolerance,
        )

    total_score = scalar_aggregate(
        scores.filter(F.col("origin") != HUB), F.sum("score")
    )
    return indexed_nodes.join(scores, "origin").select(
        "node", (F.col("score") / total_score).alias("score")
    )


def _convergence_criteria(
    count: int, damping: float, tolerance: float
) -> tuple[int, float]:
    """Return the maximum number of jobs and the per-job relative change below which the scores have converged."""
    # Each job scales the error by at most ``contraction``, so this many jobs suffice even for the smallest score.
    contraction = damping**STEPS_PER_JOB
    return (
        math.ceil(math.log(tolerance * (1 - damping) / (8 * count), contraction)),
        tolerance * (1 - contraction) / contraction,
    )


def _page_rank_broadcast(
    moves: DataFrame, count: int, damping: float, tolerance: float
) -> DataFrame:
    # Co-locate transitions by target so an iteration shuffles about one row per node, not one per task and node.
    moves = materialize(moves.hint("rebalance", "to"))
    teleport = F.when(F.col("to") == HUB, 0.0).otherwise((1 - damping) / count)

    scores = moves.filter(F.col("origin") == HUB).select(
        F.col("to").alias("origin"), F.col("chance").alias("score")
    )
    max_jobs, threshold = _convergence_criteria(count, damping, tolerance)
    for _ in range(max_jobs):
        previous_scores = scores
        for _ in range(STEPS_PER_JOB):
            contributions = moves.join(F.broadcast(scores), "origin").groupBy(
                F.col("to").alias("origin")
            )
            scores = contributions.agg(
                (teleport + damping * F.sum(F.col("chance") * F.col("score"))).alias(
                    "score"
                )
            )
        scores, max_change = _materialize_with_max_change(previous_scores, scores)
        if max_change < threshold:
            break
    return scores


def _page_rank_tiled(
    indexed_nodes: DataFrame,
    moves: DataFrame,
    num_blocks: int,
    count: int,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Run PageRank with one packed ``scores`` vector per ``block``, which is the node ID modulo ``num_blocks``.

    The transitions are shuffled once and cached by tile. Each iteration shuffles only two packed rows per tile:
    the scores of its source block and the contributions to its target block.
    """
    # Index 0 of each block is reserved for the hub.
    vector_size = indexed_nodes.agg(F.max("origin")).first()[0] // num_blocks + 2
    packed_schema = "block long, scores binary"
    dtype = TRANSITION_DTYPE

    def pack_initial_scores(nodes: pa.Table) -> pa.Table:
        scores = np.zeros(vector_size)
        scores[nodes["origin"].to_numpy() // num_blocks + 1] = 1 / count
        return pa.table({"block": nodes["block"][:1], "scores": [scores.tobytes()]})

    def pack_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, target, probability = (
                batch[name].to_numpy() for name in dtype.names
            )
            rows = np.rec.fromarrays(
                [source // num_blocks + 1, target // num_blocks + 1, probability],
                dtype=dtype,
            )
            tile_ids = source % num_blocks * num_blocks + target % num_blocks
            unique_ids = np.unique(tile_ids)
            yield pa.record_batch(
                {
                    "tile": unique_ids,
                    "moves": [
                        rows[tile_ids == tile_id].tobytes() for tile_id in unique_ids
                    ],
                }
            )

    def compute_contributions(
        key: tuple, tile: pa.Table, source_block: pa.Table
    ) -> pa.Table:
        scores = np.frombuffer(source_block["scores"][0].as_buffer())
        contributions = np.zeros(vector_size)
        for chunk in tile["moves"]:
            rows = np.frombuffer(chunk.as_buffer(), dtype)
            np.add.at(
                contributions, rows["to"], rows["chance"] * scores[rows["origin"]]
            )
        return pa.table(
            {
                "block": [key[0].as_py() % num_blocks],
                "scores": [contributions.tobytes()],
            }
        )

    def sum_contributions(terms: pa.Table) -> pa.Table:
        weights = terms["share"].to_pylist()
        vectors = [np.frombuffer(term.as_buffer()) for term in terms["scores"]]
        scores = sum(
            weight * vector
            for weight, vector in zip(weights, vectors)
            if weight is not None
        )
        node_indices = np.flatnonzero(scores[1:]) + 1
        max_change = (
            np.abs(
                vectors[weights.index(None)][node_indices] / scores[node_indices] - 1
            ).max(initial=0)
            if None in weights
            else 0.0
        )
        return pa.table(
            {
                "block": terms["block"][:1],
                "scores": [scores.tobytes()],
                "change": [max_change],
            }
        )

    def unpack_scores(row: pa.Table) -> pa.Table:
        node_ids = np.arange(vector_size - 1) * num_blocks + row["block"][0].as_py()
        return pa.table(
            {"origin": node_ids, "score": np.frombuffer(row["scores"][0].as_py())[1:]}
        )

    node_blocks = indexed_nodes.select(
        "origin", (F.col("origin") % num_blocks).alias("block")
    )
    scores = materialize(
        node_blocks.groupBy("block").applyInArrow(pack_initial_scores, packed_schema)
    )
    teleport = scores.withColumn("share", F.lit(1 - damping))
    outgoing_tiles = F.explode(
        F.sequence(F.col("block") * num_blocks, (F.col("block") + 1) * num_blocks - 1)
    ).alias("tile")
    chunks = moves.mapInArrow(pack_transitions, "tile long, moves binary")
    max_jobs, threshold = _convergence_criteria(count, damping, tolerance)
    with cached(
        chunks.repartition(num_blocks**2, "tile").sortWithinPartitions("tile")
    ) as tiles:
        # Populate the cache so the planner knows the tiles' partitioning and sort order.
        tiles.count()
        for _ in range(max_jobs):
            previous_scores = scores
            for step in range(1, STEPS_PER_JOB + 1):
                replicated = scores.select(outgoing_tiles, "scores").repartition(
                    num_blocks**2, "tile"
                )
                contributions = (
                    tiles.groupBy("tile")
                    .cogroup(replicated.groupBy("tile"))
                    .applyInArrow(compute_contributions, packed_schema)
                )
                terms = union_by_name(
                    contributions.withColumn("share", F.lit(damping)), teleport
                )
                # The previous scores have a null ``share``; the last step uses them only to measure the change.
                terms = (
                    union_by_name(terms, previous_scores)
                    if step == STEPS_PER_JOB
                    else terms
                )
                scores = terms.groupBy("block").applyInArrow(
                    sum_contributions, f"{packed_schema}, change double"
                )
            observation = Observation()
            scores = materialize(
                scores.observe(observation, F.max("change").alias("change")).drop(
                    "change"
                )
            )
            if observation.get["change"] < threshold:
                break
    return scores.groupBy("block").applyInArrow(
        unpack_scores, "origin long, score double"
    )


def _transition_probabilities(
    indexed_nodes: DataFrame, edges: DataFrame, count: int
) -> DataFrame:
    """Return the probability (``chance``) of each transition between node IDs (``origin``, ``to``), including the hub."""
    sources = indexed_nodes.withColumnRenamed("node", "source")
    targets = indexed_nodes.select(
        F.col("node").alias("target"), F.col("origin").alias("to")
    )
    out_weights = sources.join(
        edges.groupBy("source").agg(F.sum("weight").alias("outflow")), "source", "left"
    )

    typed_edges = edges.withColumns(
        {
            name: F.col(name).cast(indexed_nodes.schema["node"].dataType)
            for name in ("source", "target")
        }
    )
    indexed_edges = hash_lookup_join(
        hash_lookup_join(typed_edges, out_weights, ["source"]), targets, ["target"]
    )
    hub_self_loop = indexed_nodes.sparkSession.range(
        HUB, HUB + 1, numPartitions=1
    ).toDF("origin")
    return union_by_name(
        indexed_edges.withColumn("chance", F.col("weight") / F.col("outflow")),
        out_weights.filter(F.isnull("outflow")).withColumns(
            {"to": F.lit(HUB), "chance": F.lit(1.0)}
        ),
        targets.withColumns({"origin": F.lit(HUB), "chance": F.lit(1 / count)}),
        hub_self_loop.withColumns({"to": F.lit(HUB), "chance": F.lit(0.0)}),
    ).select("origin", "to", "chance")


def _materialize_with_max_change(
    previous_scores: DataFrame, scores: DataFrame
) -> tuple[DataFrame, float]:
    """Materialize ``scores`` and measure the maximum relative change in the same job. Task retries can't affect it."""
    joined = scores.join(
        previous_scores.withColumnRenamed("score", "earlier"), "origin"
    )
    observation = Observation()
    change = F.when(
        F.col("origin") != HUB, F.abs(F.col("earlier") / F.col("score") - 1)
    )
    materialized = materialize(
        joined.observe(observation, F.max(change).alias("change")).drop("earlier")
    )
    return materialized, observation.get["change"]
