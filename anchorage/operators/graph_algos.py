"""Graph algorithms over trend links, as iterative DataFrame jobs.

Each iteration is a join and an aggregation; the state is checkpointed to the
shared folder every iteration so plans stay short and a lost executor
recomputes from the last saved state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anchorage.session import cut_lineage


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``(vertex, component)`` with the component named by its smallest vertex.

    ``vertices`` has a ``vertex`` column; ``links`` pairs each vertex with a
    ``via`` value (two vertices sharing a ``via`` are linked).  Every ``via``
    becomes a star around its smallest vertex, so a popular one adds as many
    edges as it has vertices, not as many as it has pairs.
    """
    links = links.select("vertex", "via").distinct()
    hubs = links.groupBy("via").agg(F.min("vertex").alias("hub"))
    labels = component_labels(links.join(hubs, "via").select(F.col("vertex").alias("a"), F.col("hub").alias("b")))
    return (vertices.select("vertex").distinct().join(labels, "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))


def component_labels(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex of the undirected ``edges (a, b)`` but the smallest of each component.

    Alternates two steps until only stars are left: every vertex links its
    larger neighbours to its smallest neighbour, then its smaller neighbours
    and itself.  Each component shrinks to a star around its smallest vertex;
    the number of rounds grows with the logarithm of the longest chain.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("low"))

    def only_stars(pairs: DataFrame) -> bool:
        """Whether every vertex is either a centre or linked to a single smaller one."""
        ends = (pairs.select(F.col("u").alias("vertex"), F.lit(1).alias("below"), F.lit(0).alias("above"))
                .unionByName(pairs.select(F.col("v").alias("vertex"), F.lit(0).alias("below"), F.lit(1).alias("above")))
                .groupBy("vertex").agg(F.sum("below").alias("below"), F.max("above").alias("above")))
        return not ends.agg(F.max(F.col("below") + F.col("above") > 1)).first()[0]

    pairs = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    while not only_stars(pairs):
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(smallest(both), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("low", "u").alias("v")).distinct())
        near = large.join(smallest(large), "u")
        small = near.select("u", F.col("low").alias("v")).unionByName(
            near.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v")))
        pairs = cut_lineage(small.distinct())
    return pairs.select(F.col("u").alias("vertex"), F.col("v").alias("component"))


def bipartite_pagerank(edges: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """PageRank on an undirected weighted bipartite graph of users and items.

    ``edges`` has ``user``, ``item`` and ``weight``.  A walker at a node moves
    to a neighbour with probability proportional to the edge weight, and
    jumps to a uniformly chosen node with probability ``1 - damping``.
    Returns ``(item, score)``; scores of all nodes sum to 1.
    """
    w = cut_lineage(edges.groupBy("user", "item").agg(F.sum("weight").alias("w")).where(F.col("w") > 0))
    users = w.groupBy("user").agg(F.sum("w").alias("user_w"))
    shares = cut_lineage(w.join(users, "user").select("user", "item", "w", "user_w"))
    items = cut_lineage(shares.groupBy("item").agg(F.sum("w").alias("item_w"), F.sum(F.col("w") / F.col("user_w")).alias("from_users")))
    n = users.count() + items.count()
    # An item's score depends on the items two steps before, by way of their common users. The
    # links by way of users are summed up once; after that no step touches a user.
    links = _item_products(shares.select("user", "item", (F.col("w") / F.sqrt("user_w")).alias("weight")))
    steps = cut_lineage(links.join(items.select(F.col("item").alias("item_b"), "item_w"), "item_b")
                        .select(F.col("item_a").alias("item"), "item_b", (F.col("product") / F.col("item_w")).alias("p")))
    jump = (1 - damping) / n
    two_jumps = F.lit(jump) + F.lit(damping * jump) * F.col("from_users")
    start = F.lit(jump) + F.lit(damping / n) * F.col("from_users") if iterations % 2 else F.lit(1.0 / n)
    scores = items.select("item", start.alias("score"))
    for _ in range(iterations // 2):
        flow = (steps.join(scores.withColumnRenamed("item", "item_b"), "item_b")
                .groupBy("item").agg(F.sum(F.col("p") * F.col("score")).alias("inflow")))
        scores = cut_lineage(items.join(flow, "item")
                             .select("item", (two_jumps + F.lit(damping ** 2) * F.col("inflow")).alias("score")))
    return scores


def cooccurrence_counts(pairs: DataFrame, block_items: int = 2048, block_users: int = 4096) -> DataFrame:
    """``(item_a, item_b, shared)``: distinct users holding both items, for every ordered pair a != b.

    ``pairs`` has ``user`` and ``item``, or one row per ``user`` with its distinct ``items``.
    """
    if "items" not in pairs.columns:
        pairs = (pairs.select(F.col("user").cast("bigint").alias("user"), F.col("item").cast("bigint").alias("item"))
                 .distinct())
    return (_item_products(pairs, block_items, block_users).where("item_a != item_b")
            .select("item_a", "item_b", F.col("product").cast("bigint").alias("shared")))


def _item_products(pairs: DataFrame, block_items: int = 2048, block_users: int = 4096) -> DataFrame:
    """``(item_a, item_b, product)``: the products of two items' weights, summed over the users holding both.

    ``pairs`` holds every ``user`` and ``item`` once, with a ``weight`` or each
    with the weight 1, or lists every user's ``items``.  Only items with a common
    user are paired, each also with itself.

    Up to ``block_items`` items are multiplied where the users' lists lie (see
    ``_list_products``); more of them take a tiled product of the user x item matrix with itself.  Items
    are hashed into ``ceil(items / block_items)`` blocks; each ``(user,
    item)`` row is copied to the block pairs ``(i, j)``, ``i <= j``, that need
    its block, and the rows of one block pair are spread over tasks by user.
    Each task multiplies the dense weights of up to ``block_users`` users at
    a time (numpy) and emits only the summed item x item products of its slice,
    which are then added up per pair.  No task lists the item pairs of one
    user, and no item list passes through the driver, so the item set may be
    any size; the copies grow with the number of blocks, as in any blocked
    matrix product.
    """
    weight = [c for c in pairs.columns if c == "weight"]
    listed = "items" in pairs.columns
    items = pairs.select(F.explode("items").alias("item") if listed else "item").distinct()
    n_items = items.count()
    if n_items <= block_items:
        lists = pairs if listed else pairs.groupBy("user").agg(*[F.collect_list(c).alias(f"{c}s") for c in ("item", *weight)])
        known = np.array(sorted(r["item"] for r in items.collect()), np.int64)
        return _list_products(lists.select("items", *[f"{c}s" for c in weight]), known, block_users)
    if listed:
        pairs = pairs.select("user", F.explode("items").alias("item"))
    blocks = -(-n_items // block_items)
    own = pairs.withColumn("own", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"))
    # A row of block b is the left factor of pairs (b, j), j >= b, and the
    # right factor of pairs (i, b), i < b.
    left = own.select("user", "item", *weight, F.col("own").alias("bi"),
                      F.explode(F.sequence(F.col("own"), F.lit(blocks - 1))).alias("bj"),
                      F.lit(0).alias("side"))
    right = own.where(F.col("own") > 0).select(
        "user", "item", *weight, F.explode(F.sequence(F.lit(0), F.col("own") - 1)).alias("bi"),
        F.col("own").alias("bj"), F.lit(1).alias("side"))

    def block_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        for (bi, bj), g in rows.groupby(["bi", "bj"], sort=False):
            diagonal = bi == bj
            a_rows = g[g["side"] == 0]
            b_rows = a_rows if diagonal else g[g["side"] == 1]
            if a_rows.empty or b_rows.empty:
                continue
            a_codes, a_items = pd.factorize(a_rows["item"], sort=False)
            b_codes, b_items = (a_codes, a_items) if diagonal else pd.factorize(b_rows["item"], sort=False)
            users, _ = pd.factorize(pd.concat([a_rows["user"], b_rows["user"]], ignore_index=True), sort=False)
            a_users, b_users = users[:len(a_rows)], users[len(a_rows):]
            n_users = users.max() + 1
            kind = np.float64 if weight else np.float32
            total = np.zeros((len(a_items), len(b_items)))
            a_order, b_order = np.argsort(a_users, kind="stable"), np.argsort(b_users, kind="stable")
            a_users, a_codes = a_users[a_order], a_codes[a_order]
            b_users, b_codes = b_users[b_order], b_codes[b_order]
            a_weights = a_rows["weight"].to_numpy()[a_order] if weight else np.ones(len(a_rows), kind)
            b_weights = b_rows["weight"].to_numpy()[b_order] if weight else np.ones(len(b_rows), kind)
            for start in range(0, n_users, block_users):
                width = min(block_users, n_users - start)
                lo, hi = np.searchsorted(a_users, [start, start + block_users])
                a = np.zeros((width, len(a_items)), dtype=kind)
                a[a_users[lo:hi] - start, a_codes[lo:hi]] = a_weights[lo:hi]
                if diagonal:
                    b = a
                else:
                    lo, hi = np.searchsorted(b_users, [start, start + block_users])
                    b = np.zeros((width, len(b_items)), dtype=kind)
                    b[b_users[lo:hi] - start, b_codes[lo:hi]] = b_weights[lo:hi]
                total += a.T @ b
            x, y = np.nonzero(total)
            ia, ib = np.asarray(a_items)[x], np.asarray(b_items)[y]
            yield pd.DataFrame({"item_a": ia, "item_b": ib, "product": total[x, y]})
            if not diagonal:
                yield pd.DataFrame({"item_a": ib, "item_b": ia, "product": total[x, y]})

    spread = left.unionByName(right).repartition("bi", "bj", "user")
    partial = spread.mapInPandas(block_products, "item_a long, item_b long, product double")
    return partial.groupBy("item_a", "item_b").agg(F.sum("product").alias("product"))


def _list_products(lists: DataFrame, known: np.ndarray, block_users: int) -> DataFrame:
    """``_item_products`` of the few ``known`` items, from one list of items, and maybe of weights, per user.

    A task holds one item x item matrix and the lists of ``block_users`` users at
    a time, however many it reads, and only sums are shuffled.
    """
    weighted = len(lists.columns) > 1

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(known), len(known)))
        for batch in batches:
            for start in range(0, batch.num_rows, block_users):
                part = batch.slice(start, block_users)
                held = np.zeros((len(part), len(known)), np.float64 if weighted else np.float32)
                user = np.repeat(np.arange(len(part)), part.column(0).value_lengths().to_numpy())
                at = np.searchsorted(known, part.column(0).flatten().to_numpy())
                held[user, at] = part.column(1).flatten().to_numpy() if weighted else 1
                total += held.T @ held
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known[a]), pa.array(known[b]), pa.array(total[a, b])],
                                         ["item_a", "item_b", "product"])

    partial = lists.mapInArrow(products, "item_a long, item_b long, product double")
    return partial.groupBy("item_a", "item_b").agg(F.sum("product").alias("product"))


def top_related(cooccurrence: DataFrame, k: int = 5) -> DataFrame:
    """Per item, the ``k`` items sharing the most users (ties by smaller id), ranked 1..k."""
    w = Window.partitionBy("item_a").orderBy(F.col("shared").desc(), F.col("item_b").asc())
    return (cooccurrence.where(F.col("shared") > 0)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
