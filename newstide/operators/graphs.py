"""Connected components, PageRank and community detection on undirected graphs.

A graph is a DataFrame of links ``a, b``, each listed once, with a ``weight`` where needed. A hub
node may hold a large share of the links, so a node's links are only reduced by aggregates that
support map-side partial aggregation. Each iteration is materialized in the shared folder, which
truncates lineage and lets a job recover from executor loss.
"""

from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from newstide.operators.lookups import HotKeys, LookupTable
from newstide.storage.workspace import materialize, scratch_folder

LINKS_PER_SLICE = 100_000
_POINTER_JUMP_STEPS = 4
_STEPS_PER_CHECK = 5
_MAX_CHECKS = 100


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions, scanning the input once."""
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return links.select(
        inline(directions), *[name for name in links.columns if name not in ("a", "b")]
    )


def _contract_graph(links: DataFrame, groups: LookupTable) -> DataFrame:
    """Replace both endpoints of each link with their ``group``."""
    for endpoint in ("a", "b"):
        links = groups.select(f"node AS {endpoint}", "group").join(links, endpoint)
        links = links.withColumn(endpoint, col("group")).drop("group")
    return links


def _compose_group_mappings(first: LookupTable, *rest: LookupTable) -> DataFrame:
    """Compose ``node, group`` mappings in order. Groups missing from a later one are unchanged."""
    composed = first.table.select("node", "group")
    for mapping in rest:
        next_groups = mapping.select("node AS group", "group AS next_group")
        composed = next_groups.join(composed, "group", "left").selectExpr(
            "node", "coalesce(next_group, group) AS group"
        )
    return composed


def _distinct_nodes(links: DataFrame) -> DataFrame:
    return links.select(explode(array("a", "b")).alias("node")).distinct()


def _find_min_hash_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its minimum-hash neighbour as ``group``."""
    neighbours = symmetrize_links(links.where("a != b")).groupBy(col("a").alias("node"))
    return neighbours.agg(min_by("b", xxhash64("b", lit(seed))).alias("group"))


def _follow_pointers(pointers: LookupTable) -> DataFrame:
    """Follow each node's pointer for ``_POINTER_JUMP_STEPS`` steps.

    Every path eventually enters a two-node cycle, so it is labelled with the smaller of its last
    two nodes. A star of any size therefore collapses in one iteration.
    """
    last_step = pointers.select("node AS group", "group AS next_group")
    paths = last_step.join(
        _compose_group_mappings(*[pointers] * (_POINTER_JUMP_STEPS - 1)), "group"
    )
    return paths.selectExpr("node", "least(group, next_group) AS group")


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node linked to another, using a member as the label.

    In each iteration, every node points to its minimum-hash neighbour and follows the pointers for
    a few steps. Nodes with the same label are contracted (Bögeholz, Brand and Todor, 2020). With a
    new hash seed each time, the iteration count is logarithmic in component size, even for a long
    chain. Only distinct links between groups are kept, so each iteration has a smaller input.
    """
    with scratch_folder(links.sparkSession) as scratch_dir:
        links, mappings = materialize(links.select("a", "b"), scratch_dir), []
        for seed in count():
            pointers = LookupTable.of(
                _find_min_hash_neighbours(links, seed), scratch_dir
            )
            mappings.append(LookupTable.of(_follow_pointers(pointers), scratch_dir))
            contracted = _contract_graph(links, mappings[-1]).where("a != b")
            contracted = contracted.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            )
            links = materialize(contracted.distinct(), scratch_dir)
            if links.isEmpty():
                return materialize(
                    _compose_group_mappings(*mappings).toDF("node", "component")
                )


def _slices() -> Column:
    return expr(f"ceil(links / {LINKS_PER_SLICE})")


def _chebyshev_factors(damping: float) -> Iterator[float]:
    yield 1.0
    factor = 2.0
    while True:
        factor = 1 / (1 - damping**2 * factor / 4)
        yield factor


def _page_rank_step(
    state: DataFrame,
    transitions: DataFrame,
    base_score: float,
    damping: float,
    factor: float,
) -> DataFrame:
    """Propagate each ``guess`` along the links to get ``score``, then extrapolate the next guess.

    Each node has a self-loop with zero share that carries its state, so a step reads ``state`` once.
    """
    score = f"{base_score}D + {damping}D * sum(guess * share)"
    from_self_loop = "max({}) FILTER (WHERE a = b)".format
    return (
        state.withColumn("slice", explode(sequence(lit(0), _slices() - 1)))
        .join(transitions, ["a", "slice"])
        .groupBy("b")
        .agg(
            expr(f"{from_self_loop('links')} AS links"),
            expr(f"{from_self_loop('strength')} AS strength"),
            expr(f"{score} AS score"),
            expr(
                f"{factor}D * ({score}) + (1 - {factor}D) * {from_self_loop('last_guess')} AS guess"
            ),
            expr(f"{from_self_loop('guess')} AS last_guess"),
        )
        .withColumnRenamed("b", "a")
    )


def _page_rank_error_bound(
    state: DataFrame, base_score: float, damping: float
) -> float:
    """Return an upper bound on the relative error of every ``score``.

    Solving the PageRank equation with right-hand side ``base_score`` gives the true scores, and
    with ``(1 - damping) * strength`` gives the strengths. So a residual within e times the sum of
    the two, with the second scaled to stay below the guesses, implies an error within
    e * (true score + guess).
    """
    scale = state.agg(greatest(F.min(col("last_guess") / col("strength")), lit(0.0)))
    normalizer = base_score + (1 - damping) * scale.scalar() * col("strength")
    residuals = state.select(
        (F.abs(col("score") - col("last_guess")) / normalizer).alias("e")
    )
    max_residual = residuals.agg(F.max("e")).first()[0] or 0.0
    return 2 * max_residual / (1 - max_residual) if max_residual < 1 else float("inf")


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute weighted PageRank as ``node, links, score``, with relative error within ``tolerance``.

    The transition matrix of an undirected graph has real eigenvalues, so Chebyshev acceleration
    applies and needs about a third as many steps as power iteration. A hub's links are salted to
    limit skew. ``links`` is read twice, so it should be materialized.
    """
    with scratch_folder(links.sparkSession) as scratch_dir:
        edges = symmetrize_links(links)
        degrees = LookupTable.of(
            edges.groupBy("a").agg(
                F.count("*").alias("links"), F.sum("weight").alias("strength")
            ),
            scratch_dir,
        )
        nodes = degrees.table
        num_nodes, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
        base_score = (1 - damping) / max(num_nodes, 1)
        out_edges = degrees.join(edges, "a").select(
            "a",
            "b",
            pmod(xxhash64("b"), _slices()).alias("slice"),
            (col("weight") / col("strength")).alias("share"),
        )
        transitions = materialize(
            out_edges.union(nodes.select("a", "a", lit(0), lit(0.0))), scratch_dir
        )

        initial_guess = base_score + damping * col("strength") / (total_strength or 1)
        state = nodes.withColumns({"guess": initial_guess, "last_guess": initial_guess})
        factors = _chebyshev_factors(damping)
        for _ in range(_MAX_CHECKS):
            for factor in islice(factors, _STEPS_PER_CHECK):
                state = _page_rank_step(state, transitions, base_score, damping, factor)
            state = materialize(state, scratch_dir)
            if _page_rank_error_bound(state, base_score, damping) <= tolerance:
                return materialize(
                    state.select(col("a").alias("node"), "links", "score")
                )
    raise RuntimeError(f"PageRank did not come within a tolerance of {tolerance}")


def _run_local_move_sweep(
    edges: DataFrame,
    hot_keys: HotKeys,
    membership: LookupTable,
    total_strength: int,
    to_larger: bool,
) -> DataFrame:
    """Assign each node to the group, current or neighbouring, with the highest modularity gain.

    All nodes move simultaneously, so two could swap groups indefinitely. A sweep therefore allows
    moves in one direction only: to groups of larger ``volume`` (total strength), or to smaller
    ones. The ``before`` column sums to the modularity at the start of the sweep, minus a constant.
    """
    current = membership.select("node AS a", "strength", "group", "volume")
    candidates = membership.select("node AS b", "group AS offer", "volume AS offered")
    is_allowed = f"(offered, offer) {'>=' if to_larger else '<='} (volume, group)"
    expected_weight = (
        f"strength / {total_strength} * (offered - if(offer = group, strength, 0))"
    )
    return (
        candidates.join(current.join(edges, "a", hot=hot_keys), "b", hot=hot_keys)
        .where(is_allowed)
        .groupBy("a", "strength", "offer")
        .agg(
            expr(f"sum(if(a = b, 0, weight)) - max({expected_weight}) AS gain"),
            expr("max(offer = group) AS stays"),
        )
        .groupBy("a", "strength")
        .agg(
            expr("max(struct(gain, stays, offer)).offer AS group"),
            expr(f"sum(if(stays, gain, 0)) / {total_strength} AS before"),
        )
        .withColumnRenamed("a", "node")
    )


def _add_group_volumes(
    assignments: DataFrame, is_small: bool, scratch_dir: str
) -> LookupTable:
    """Add each group's ``volume``.

    A window sends a whole group to one task, so it is only used for small tables.
    """
    if is_small:
        volume = F.sum("strength").over(Window.partitionBy("group"))
        return LookupTable.of(assignments.withColumn("volume", volume), scratch_dir)
    assignments = materialize(assignments, scratch_dir)
    volumes = LookupTable.of(
        assignments.groupBy("group").agg(F.sum("strength").alias("volume")), scratch_dir
    )
    return LookupTable.of(volumes.join(assignments, "group"), scratch_dir)


def _optimize_modularity(
    edges: DataFrame, total_strength: int, tolerance: float, scratch_dir: str
) -> LookupTable:
    """Alternate sweep directions until a pair of sweeps adds less than ``tolerance`` modularity."""
    best = membership = LookupTable.of(_init_singleton_communities(edges), scratch_dir)
    hot_keys, modularity = HotKeys(edges, "a"), 0.0
    while True:
        for to_larger in (True, False):
            assignments = _run_local_move_sweep(
                edges, hot_keys, membership, total_strength, to_larger
            )
            previous = membership
            membership = _add_group_volumes(
                assignments, membership.is_small, scratch_dir
            )
        gain = (membership.table.agg(F.sum("before")).first()[0] or 0.0) - modularity
        if gain < tolerance:
            return previous if gain > 0 else best
        best, modularity = previous, modularity + gain


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    strengths = edges.groupBy("a").agg(F.sum("weight").alias("strength"))
    return strengths.selectExpr(
        "a AS node", "strength", "a AS group", "strength AS volume"
    )


def _compute_modularity(edges: DataFrame, total_strength: int) -> float:
    """Compute the modularity of a contracted graph, treating each node as one community."""
    internal_share = F.sum(when(col("a") == col("b"), col("weight"))) / total_strength
    terms = edges.groupBy("a").agg(
        (internal_share - F.pow(F.sum("weight") / total_strength, 2)).alias("term")
    )
    return terms.agg(F.sum("term")).first()[0] or 0.0


def louvain_communities(links: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return ``node, community`` using the Louvain method (Blondel et al., 2008).

    Node IDs must be integers. Each level moves nodes between groups until convergence, then
    contracts each group to one node. Stops after a level adds less than ``tolerance`` modularity.
    """
    with scratch_folder(links.sparkSession) as scratch_dir:
        links = materialize(links.select("a", "b", "weight"), scratch_dir)
        total_strength = 2 * (links.agg(F.sum("weight")).first()[0] or 1)
        # Self-loops make each node's current group a candidate, and later hold intra-group weight.
        edges = symmetrize_links(links).union(
            _distinct_nodes(links).select("node", "node", lit(0))
        )
        edges = materialize(edges, scratch_dir)
        mappings, modularity, gain = [], -1.0, 1.0
        while gain >= tolerance:
            membership = _optimize_modularity(
                edges, total_strength, tolerance, scratch_dir
            )
            contracted = _contract_graph(edges, membership).groupBy("a", "b")
            edges = materialize(
                contracted.agg(F.sum("weight").alias("weight")), scratch_dir
            )
            gain = _compute_modularity(edges, total_strength) - modularity
            if gain <= 0:
                break
            mappings.append(membership)
            modularity += gain
        return materialize(_compose_group_mappings(*mappings).toDF("node", "community"))
