"""Trie of the turns that conversations have in common at their start.

A conversation may begin with turns of another one, its base, and go on with its own. Such a conversation is never put
together. Each run of turns has a fingerprint (a polynomial in its turns' hashes, modulo three primes), and fingerprints
of two runs combine into that of both, one after the other. So every prefix of a rebuilt conversation gets its
fingerprint from a prefix of the base and a difference of two prefixes of the conversation itself.

Prefixes with the same depth and fingerprint are one node. Each carries the SHA-256 reference of its last turn; if a node
ever held two different ones, the fingerprints would have collided and are computed again with other bases.

Sums along a conversation are taken within blocks and then over the blocks' totals, so the longest conversation is spread
over as many tasks as its turns fill. Joins leave the splitting of crowded nodes to adaptive execution.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.components import store

PRIMES = (2147483647, 2147483629, 2147483587)
_NODE = ["depth", "f0", "f1", "f2"]
_PARENT = ["depth", "p0", "p1", "p2"]
#: Conversation ids hashed as one text, and nodes of one conversation summed in one task.
_IDS, _NODES = 1 << 16, 1 << 20


def _power(base: int, prime: int, exponent: Column) -> Column:
    """``base ** exponent % prime`` for exponents below 2^36, from tables of powers of the exponent's six-bit digits."""
    result = None
    for digit in range(6):
        step = pow(base, 64**digit, prime)
        table = F.lit([pow(step, k, prime) for k in range(64)])
        factor = table[F.shiftright(exponent, 6 * digit).bitwiseAND(63).cast("int")].cast("long")
        result = factor if result is None else result * factor % prime
    return result


def running_sums(rows: DataFrame, key: str, block: Column, order: Column, values: dict[str, Column]) -> DataFrame:
    """Add the sum of each of ``values`` over the rows of a ``key`` up to this one, by ``block`` and then ``order``. One
    task holds one block, never a whole key."""
    rows = rows.withColumns({"_block": block, "_order": order} | {f"_{name}": value for name, value in values.items()})
    totals = rows.groupBy(key, "_block").agg(*[F.sum(f"_{name}").alias(name) for name in values])
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(key, "_block", *[F.sum(name).over(earlier).alias(f"_before_{name}") for name in values])
    within = Window.partitionBy(key, "_block").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumns({name: F.sum(f"_{name}").over(within) for name in values})
    joined = summed.join(before, [key, "_block"], "left")
    joined = joined.withColumns({name: F.col(name) + F.coalesce(f"_before_{name}", F.lit(0)) for name in values})
    return joined.drop("_block", "_order", *[f"_{name}" for name in values], *[f"_before_{name}" for name in values])


def stored_turns(conversations: DataFrame) -> DataFrame:
    """The turns in order, each as the reference of its content and the length of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), text.alias("text"))
    in_order = turns.repartitionByRange(*order).sortWithinPartitions(*order)
    reference = F.unhex(F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    return store(
        in_order.select("conv_id", F.monotonically_increasing_id().alias("at"), reference.alias("turn_ref"), F.char_length("text").cast("long").alias("chars")),
        "stored-turns",
    )


def _prefixes(turns: DataFrame, bases: list[int]) -> DataFrame:
    """Each turn with its ``position`` from 1, its terms ``t0`` to ``t2``, and the fingerprint ``f0`` to ``f2`` of its
    conversation up to it, the sum of the terms."""
    block, order = F.shiftright("at", 33), F.col("at")
    placed = running_sums(turns, "conv_id", block, order, {"position": F.lit(1)})
    terms = {
        f"t{k}": F.pmod(F.xxhash64("turn_ref", F.lit(k)), F.lit(prime)) * _power(base, prime, F.col("position")) % prime
        for k, (base, prime) in enumerate(zip(bases, PRIMES))
    }
    summed = running_sums(placed.withColumns(terms), "conv_id", block, order, {f"f{k}": F.col(f"t{k}") for k in range(3)})
    return store(summed.withColumns({f"f{k}": F.col(f"f{k}") % prime for k, prime in enumerate(PRIMES)}), "turn-prefixes")


def _rebuilt_prefixes(turns: DataFrame, base_id: Column, head_turns: Column, longest_head: int, bases: list[int]) -> DataFrame:
    """One row for each conversation and depth of its rebuilt form, the empty prefix included."""
    prefixes = _prefixes(turns, bases)
    hashes = [f"f{k}" for k in range(3)]
    own_head = F.max(F.when(F.col("position") == head_turns, F.struct(*hashes)))
    convs = prefixes.groupBy("conv_id").agg(F.max("position").alias("turns"), own_head.alias("own")).select(
        "conv_id", "turns", "own", base_id.alias("base"), head_turns.cast("long").alias("head")
    )
    starts = prefixes.where(F.col("position") <= longest_head).withColumnRenamed("conv_id", "base")
    heads = convs.select("conv_id", "base", "head").join(starts, "base").where("position <= head")
    taken = heads.groupBy("conv_id").agg(F.max(F.struct("position", *hashes)).alias("taken"))
    length = F.coalesce("taken.position", F.lit(0))
    convs = convs.join(taken, "conv_id", "left").select(
        "conv_id", "own", "taken", "head", (F.col("head") - length).alias("shift"),
        (length + F.greatest(F.col("turns") - F.col("head"), F.lit(0))).alias("length"),
    )

    tails = prefixes.join(convs, "conv_id").where("position > head")
    moved = {"depth": F.col("position") - F.col("shift")}
    for k, (base, prime) in enumerate(zip(bases, PRIMES)):
        back = F.lit([pow(base, -shift, prime) for shift in range(longest_head + 1)])[F.col("shift").cast("int")].cast("long")
        rest = F.pmod(F.col(f"f{k}") - F.coalesce(f"own.f{k}", F.lit(0)), F.lit(prime))
        moved |= {f"f{k}": (F.coalesce(f"taken.f{k}", F.lit(0)) + rest * back % prime) % prime, f"t{k}": F.col(f"t{k}") * back % prime}
    columns = ["conv_id", *_NODE, "t0", "t1", "t2", "turn_ref", "chars", "length"]
    heads = heads.withColumnRenamed("position", "depth").join(convs.select("conv_id", "length"), "conv_id")
    roots = convs.select("conv_id", "length", F.lit(0).alias("chars"), F.lit(None).cast("binary").alias("turn_ref"),
                         *[F.lit(0).cast("long").alias(c) for c in [*_NODE, "t0", "t1", "t2"]])
    steps = heads.select(*columns).unionByName(tails.withColumns(moved).select(*columns)).unionByName(roots.select(*columns))
    parents = [F.pmod(F.col(f"f{k}") - F.col(f"t{k}"), F.lit(prime)).alias(f"p{k}") for k, prime in enumerate(PRIMES)]
    return store(steps.select("conv_id", *_NODE, *parents, "turn_ref", "chars", (F.col("depth") == F.col("length")).alias("last")), "rebuilt-prefixes")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's list of ids, whose pieces follow one another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, piece in zip(*[column.to_pylist() for column in batch.columns]):
            if key == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(piece.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=[*_NODE, "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], names=[*_NODE, "ends_sha256"])


def _ends(steps: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node at which a conversation ends. Ids are joined in blocks of neighbouring ids first, so a
    node with very many is hashed block by block and never held as a whole."""
    blocks = steps.where("last").groupBy(*_NODE, F.floor(F.col("conv_id") / _IDS).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )
    in_order = blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").select(*_NODE, "ids")
    return in_order.mapInArrow(_hash_lists, "depth long, f0 long, f1 long, f2 long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, base_id: Column, head_turns: Column, longest_head: int) -> DataFrame:
    """The trie of all rebuilt conversations, one row per node.

    Conversation c is the first ``head_turns`` turns (``longest_head`` at most) of conversation ``base_id``, all if it has
    fewer and none if there is no such conversation, followed by c's own turns after its first ``head_turns``. Both are
    expressions over ``conv_id``. Turns are ordered by ``turn`` (NULL first), then role and text, so repeated rows are
    turns of their own; a NULL role or text counts as empty, and rows without ``conv_id`` are left out. No conversations
    give no nodes.

    Returns ``conv_id`` (the node's smallest member; together with ``depth`` it identifies the node), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (characters of texts in its subtree that
    need not be stored or computed again) and ``ends_sha256`` of the ids of the conversations that end here.
    """
    turns, bases = stored_turns(conversations), [1103515245, 69069, 1664525]
    while True:
        steps = _rebuilt_prefixes(turns, base_id, head_turns, longest_head, bases)
        grouped = steps.groupBy(*_NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
            *[F.max(f"p{k}").alias(f"p{k}") for k in range(3)], F.min("turn_ref").alias("low"), F.max("turn_ref").alias("high"),
        )
        nodes = store(grouped, "trie-nodes")
        if nodes.where("low <> high").isEmpty():
            break
        bases = [base + 2 for base in bases]

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(f"p{k}").alias(f"f{k}") for k in range(3)]).agg(
        F.count("*").alias("n_children")
    )
    nodes = nodes.join(children, _NODE, "left").fillna(0, ["n_children"]).withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
    nodes = store(nodes.withColumn("leaf", (F.col("n_children") == 0).cast("int")), "trie-nodes")

    # A conversation is the smallest member of its nodes from some depth on. What these hold also counts for the nodes
    # above them, which are the conversation's shorter prefixes.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("first"), F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf"))
    below = steps.join(owners, "conv_id").where("depth < first").groupBy(*_NODE).agg(
        F.sum("saved").alias("saved_below"), F.sum("leaf").alias("leaves_below")
    )
    from_the_end = -F.col("depth")
    summed = running_sums(nodes, "conv_id", F.floor(from_the_end / _NODES), from_the_end, {"own_saved": F.col("saved"), "own_leaves": F.col("leaf")})
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(f"f{k}").alias(f"p{k}") for k in range(3)], F.col("conv_id").alias("parent_conv_id"))
    whole = summed.join(below, _NODE, "left").join(_ends(steps), _NODE, "left").join(parents, _PARENT, "left")
    return whole.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("own_leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
