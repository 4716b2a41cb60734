"""Partitioning of documents into shards of equal row counts that co-locate linked documents.

Implements balanced label propagation (Ugander and Backstrom, 2013) using only DataFrame operations. Documents are first
assigned round-robin in hash order. In each iteration, a linked document proposes a move to the shard with most of its
neighbours, and quotas accept the moves with the largest gains: two shards can always swap equal numbers of documents,
and further moves are limited by the target's free capacity. Unlinked documents cost nothing to move, so they count as
free capacity and fill whatever remains at the end. Only numeric columns are shuffled, never the text.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    desc,
    expr,
    greatest,
    least,
    length,
    lit,
    when,
    xxhash64,
)

from topicsieve.llm.numbering import with_row_numbers
from topicsieve.operators.joins import join_by_key
from topicsieve.runtime.sizing import (
    broadcast_if_small,
    collect_small,
    compact_partitions,
    create_local_dataframe,
)


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    max_iterations: int = 8,
) -> DataFrame:
    """Assign each document a 0-based `shard` and a `slot`, numbered consecutively from 0 within the shard.

    The result also contains `doc_id`, and the `n_bytes` and `text_crc32` of the UTF-8 text.

    Shard row counts differ by at most one, so a group that does not fit in one shard is split. Duplicate texts are
    linked, as are the (`doc_id`, `linked_id`) pairs in `links`; pairs with a null or unknown id are ignored. Null text
    is treated as empty. Every row gets its own slot, even if it is a duplicate or its `doc_id` is null. Other columns
    are ignored. All ties are broken by hash, so the result does not depend on row order.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    nodes = compact_partitions(_build_nodes(docs))
    n_nodes = nodes.count()
    capacities = [
        n_nodes // n_shards + (shard < n_nodes % n_shards) for shard in range(n_shards)
    ]
    edges = (
        _link_duplicate_texts(nodes)
        if links is None
        else _link_duplicate_texts(nodes).union(_map_links_to_nodes(links, nodes))
    )
    labels, free_slots = propagate_labels(edges, capacities, max_iterations)

    labelled = nodes.drop("text_hash").join(broadcast_if_small(labels), "node", "left")
    unlinked = _fill_remaining_capacity(
        labelled.filter("shard IS NULL").drop("shard"), free_slots
    )
    assigned = compact_partitions(
        labelled.filter("shard IS NOT NULL").unionByName(unlinked)
    )
    return with_row_numbers(assigned, ["shard"], ["node"], "slot").select(
        "doc_id", "n_bytes", "text_crc32", "shard", "slot"
    )


def propagate_labels(
    links: DataFrame, capacities: list[int], max_iterations: int
) -> tuple[DataFrame, list[int]]:
    """Return the `shard` of each `node` that has a `neighbour`, and the remaining capacity of each shard.

    Node n starts in shard n modulo the shard count, which must respect the capacities. Neighbours that move
    simultaneously could oscillate forever, so iterations alternate between two phases: nodes whose neighbours mostly
    have smaller ids, and the rest. The search stops when neither phase reduces the edge cut, and returns the best
    assignment found.
    """
    n_shards = len(capacities)
    symmetric_links = links.select("node", "neighbour").union(
        links.select("neighbour", "node")
    )
    edges = compact_partitions(symmetric_links.filter("node != neighbour").distinct())
    labels = edges.selectExpr("node", f"int(node % {n_shards}) AS shard").distinct()
    best_cut = math.inf
    best_assignment = None
    phase = 1
    stalled_phases = set()
    for iteration in range(max_iterations + 1):
        labels = compact_partitions(labels)
        proposals = compact_partitions(_propose_moves(edges, labels, n_shards))
        aggregates = (
            expr("count(*) AS n_nodes"),
            expr("sum(n_cut) AS n_cut"),
            expr("max(gain) AS gain"),
        )
        totals = collect_small(
            proposals.groupBy("shard", "turn").agg(*aggregates).coalesce(1)
        )
        free_slots = list(capacities)
        for row in totals:
            free_slots[row.shard] -= row.n_nodes
        if (n_cut := sum(row.n_cut for row in totals)) < best_cut:
            best_cut = n_cut
            best_assignment = (labels, free_slots)
            stalled_phases = set()
        else:
            stalled_phases.add(phase)
        active_phases = {row.turn for row in totals if row.gain > 0} - stalled_phases
        if not active_phases or iteration == max_iterations:
            break
        phase = 1 - phase if 1 - phase in active_phases else phase
        can_move = expr(f"gain > 0 AND turn = {phase}")
        labels = (
            proposals.filter(~can_move)
            .select("node", "shard")
            .union(_accept_moves(proposals.filter(can_move), free_slots))
        )
    return best_assignment


def _build_nodes(docs: DataFrame) -> DataFrame:
    """Return each row's metadata with a 0-based `node` id. Duplicate rows are grouped for numbering, then exploded."""
    text = coalesce(col("text").cast("string"), lit("")).cast("binary")
    metadata = docs.select(
        col("doc_id").cast("bigint"),
        length(text).cast("bigint").alias("n_bytes"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    row_counts = compact_partitions(metadata.groupBy(*metadata.columns).count())
    numbered = with_row_numbers(
        row_counts, [], metadata.columns, "first_node", weight=col("count")
    )
    # Explode in two steps to keep the arrays small for heavily duplicated rows.
    chunks = numbered.selectExpr(
        "*", "explode(sequence(first_node, first_node + count - 1, 65536)) AS run"
    )
    return chunks.selectExpr(
        *metadata.columns,
        "explode(sequence(run, least(run + 65535, first_node + count - 1))) node",
    )


def _link_duplicate_texts(nodes: DataFrame) -> DataFrame:
    """Connect each group of duplicate texts as a star graph, which needs only one edge per duplicate."""
    groups = nodes.groupBy("text_hash").agg(
        F.min("node").alias("neighbour"), count("*").alias("copies")
    )
    return join_by_key(
        nodes, groups.filter("copies > 1"), ["text_hash"], "inner"
    ).select("node", "neighbour")


def _map_links_to_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map links between document ids to edges between nodes. A duplicated id maps to its smallest node."""
    id_to_node = nodes.groupBy("doc_id").agg(F.min("node").alias("node"))
    sources = join_by_key(
        links.select("doc_id", "linked_id"), id_to_node, ["doc_id"], "inner"
    )
    targets = id_to_node.selectExpr("doc_id AS linked_id", "node AS neighbour")
    return join_by_key(sources, targets, ["linked_id"], "inner").select(
        "node", "neighbour"
    )


def _propose_moves(edges: DataFrame, labels: DataFrame, n_shards: int) -> DataFrame:
    """Return each node's `shard`, cut edges (`n_cut`), `target` shard with most neighbours, `gain` and phase (`turn`)."""
    votes = join_by_key(
        edges, labels.withColumnRenamed("node", "neighbour"), ["neighbour"], "inner"
    )
    votes = votes.selectExpr(
        "node",
        "shard",
        "1 AS votes",
        "if(neighbour < node, 1, -1) AS lean",
        "false AS is_home",
    )
    return (
        votes.union(labels.selectExpr("node", "shard", "0", "0", "true"))
        .groupBy("node", "shard")
        .agg(
            F.sum("votes").alias("votes"),
            F.sum("lean").alias("lean"),
            F.max("is_home").alias("is_home"),
        )
        .groupBy("node")
        .agg(
            expr("max(if(is_home, shard, NULL)) AS shard"),
            expr("sum(if(is_home, 0, votes)) AS n_cut"),
            expr(
                f"max_by(shard, votes * {n_shards} + pmod(shard + node, {n_shards})) AS target"
            ),
            expr("max(votes) - max(if(is_home, votes, 0)) AS gain"),
            expr("if(sum(lean) > 0, 0, 1) AS turn"),
        )
    )


def _accept_moves(moves: DataFrame, free_slots: list[int]) -> DataFrame:
    """Accept the highest-gain moves within each shard pair's quota, and return the next `shard` of each `node`."""
    capacities = [
        {"target": shard, "room": free} for shard, free in enumerate(free_slots)
    ]
    pair_window = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    target_window = Window.partitionBy("target").orderBy(desc("top_gain"), "shard")
    quotas = (
        moves.groupBy("shard", "target")
        .agg(count("*").alias("wanted"), F.max("gain").alias("top_gain"))
        .withColumn(
            "swapped",
            when(
                count("*").over(pair_window) == 2, F.min("wanted").over(pair_window)
            ).otherwise(0),
        )
        .withColumn("rest", expr("wanted - swapped"))
        .withColumn("ahead", F.sum("rest").over(target_window) - col("rest"))
        .join(
            broadcast_if_small(
                create_local_dataframe(
                    moves.sparkSession, capacities, "target int, room bigint"
                )
            ),
            "target",
        )
        .selectExpr(
            "shard",
            "target",
            "swapped + least(rest, greatest(room - ahead, 0)) AS quota",
        )
    )
    ranked = with_row_numbers(
        moves.withColumn("loss", -col("gain")),
        ["shard", "target"],
        ["node"],
        "place",
        ["loss"],
    )
    with_quotas = join_by_key(ranked, quotas, ["shard", "target"], "inner")
    return with_quotas.selectExpr("node", "if(place < quota, target, shard) AS shard")


def _fill_remaining_capacity(nodes: DataFrame, free_slots: list[int]) -> DataFrame:
    """Assign nodes to the free slots. Each shard gets a range of row numbers, matched with a binned range join."""
    bin_size = max(1, -(-sum(free_slots) // len(free_slots)))
    shard_ranges = [
        {"stretch": bin_id, "shard": shard, "first_place": end - free, "end_place": end}
        for shard, (free, end) in enumerate(zip(free_slots, accumulate(free_slots)))
        for bin_id in range((end - free) // bin_size, (end - 1) // bin_size + 1)
        if free
    ]
    schema = "stretch bigint, shard int, first_place bigint, end_place bigint"
    return (
        with_row_numbers(nodes, [], ["node"], "place")
        .withColumn("stretch", expr(f"place DIV {bin_size}"))
        .join(
            broadcast_if_small(
                create_local_dataframe(nodes.sparkSession, shard_ranges, schema)
            ),
            "stretch",
        )
        .filter("place >= first_place AND place < end_place")
        .select(*nodes.columns, "shard")
    )
