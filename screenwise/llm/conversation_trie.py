"""The prefix trie of conversations: which openings they share, and what that saves.

A node is a distinct sequence of first turns (role and text); its members are the
conversations that start with it.  The root has no turns, so all are its members.

Turns are cut into blocks of ``BLOCK_TURNS``:

1. Each conversation becomes a few rows, one per block, named by a digest of all
   turns up to the block's end.  Equal digests are one class of the same opening.
2. Where only one block follows an opening, all its members agree on every turn of
   it, so its nodes are known without a comparison.  Only blocks with siblings are
   taken apart, turn by turn, to find where they part.  This works on the distinct
   blocks, however many conversations share them.

Sums over subtrees need no walk through the levels.  Every node belongs to its
smallest member, and the nodes of one conversation form a chain that ends with
its last turn.  A subtree is the chains of its members, from the node on, so one
more aggregation over the blocks adds up the chains.

Turns are in order of ``turn`` (null first), equal ones in order of their digest.
A null role or text counts as an empty one.  Turns without ``conv_id`` belong to
no conversation and are left out.  Repeated turns stay repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.session import ship_library, written

BLOCK_TURNS = 8
ROOT = ""
_ROWS_AT_ONCE = 5_000
_PIECE_CHARS = 100_000  # text of ids that is hashed in one go
_SALTS = 1024  # groups over which the children of one node are spread


def _blocks(size: int):
    """Blocks of conversations, from turns in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        conversation, number, above, turns = None, 0, ROOT, []

        def close(ends: bool) -> str:
            key = sha256((above + "".join(t[0] for t in turns)).encode()).hexdigest()
            done.append((conversation, number, above, key, [t[0] for t in turns], [t[1] for t in turns], ends))
            return key

        for batch in batches:
            for own, digest, size_of_text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != conversation:
                    if turns:
                        close(True)
                    conversation, number, above, turns = own, 0, ROOT, []
                elif len(turns) == size:
                    number, above, turns = number + 1, close(False), []
                turns.append((digest, size_of_text))
            if len(done) > _ROWS_AT_ONCE:
                yield _as_batch(done, batch.schema.field(0).type)
                done = []
            kind = batch.schema.field(0).type
        if turns:
            close(True)
            yield _as_batch(done, kind)

    return run


def _as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    kinds = [kind, pa.int64(), pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.bool_()]
    columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "block", "parent", "key", "turns", "bytes", "ends"])


def conversation_blocks(turns: DataFrame, size: int) -> DataFrame:
    """One row per conversation and block of turns."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256)
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest").select("conv_id", "digest", "bytes")
    ship_library(turns.sparkSession)
    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, block long, parent string, key string, turns array<string>, bytes array<long>, ends boolean"
    return written(rows.mapInArrow(_blocks(size), schema), "conversation-blocks")


def _by_turn(classes: DataFrame, size: int, totals: dict[str, Column]) -> DataFrame:
    """Nodes of the blocks: ``key``, ``parent``, ``depth``, ``bytes`` and ``totals``.

    Blocks without siblings are spread out as they are; those with siblings are
    added up over their common first turns.
    """
    keys = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda n: F.sha2(F.concat("parent", F.array_join(F.slice("turns", F.lit(1), n), "")), 256))
    parents = F.concat(F.array("parent"), keys)
    spread = classes.select(
        "alone", "block", "sums", F.size("turns").alias("length"), F.posexplode(F.arrays_zip(keys.alias("key"), parents.alias("parent"), F.col("bytes"))).alias("at", "turn")
    ).where("at < length")
    nodes = spread.select(
        "alone", "turn.*", (F.col("block") * size + F.col("at") + 1).alias("depth"),
        F.struct(*[F.col(f"sums.{c}") if c != "ended" else F.when(F.col("at") + 1 == F.col("length"), F.col("sums.ended")).otherwise(0).alias(c) for c in totals]).alias("sums"),
    )
    parted = nodes.where("NOT alone").groupBy("key", "parent", "bytes", "depth").agg(*[total.alias(c) for c, total in totals.items()])
    return parted.unionByName(nodes.where("alone").select("key", "parent", "bytes", "depth", "sums.*"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further
    ones by ``conv_id`` that have no turns.  Per node: ``key``, ``depth``, ``conv_id``
    (smallest member), ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes of the subtree) and ``saved_bytes``: what the
    members need not store or compute again in the subtree, the text of each node
    for all members but one.  The second table has ``key`` and ``conv_id``.
    Without conversations, both are empty.
    """
    blocks = conversation_blocks(turns, size)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    last = blocks.where("ends").select("conv_id", "key")
    ends = written(ids.where("conv_id IS NOT NULL").distinct().join(last, "conv_id", "left").select(F.coalesce("key", F.lit(ROOT)).alias("key"), "conv_id"), "conversation-ends")

    members = F.struct(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.count_if("ends").alias("ended"))
    classes = blocks.groupBy("key", "parent", "block").agg(F.first("turns").alias("turns"), F.first("bytes").alias("bytes"), members.alias("sums"))
    classes = written(classes, "conversation-classes")
    alone = classes.groupBy("parent").agg(F.count("*").alias("n"), F.min("key").alias("key")).where("n = 1").select("key", F.lit(True).alias("alone"))
    classes = written(classes.join(alone, "key", "left").withColumn("alone", F.coalesce("alone", F.lit(False))), "conversation-classes")

    totals = {"n_convs": F.sum("sums.n_convs"), "conv_id": F.min("sums.conv_id"), "ended": F.sum("sums.ended")}
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.count_if(F.col("key") == ROOT).alias("ended")).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("key"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("bytes"), F.lit(0).cast("long").alias("depth"), *totals)
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    nodes = written(_by_turn(classes, size, totals).unionByName(root).withColumn("saved", saved), "trie-nodes")

    chains = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("chain"), F.max_by((F.col("n_convs") == F.col("ended")).cast("long"), "depth").alias("leaf")
    )
    sums = F.struct(F.sum("chain").alias("chains"), F.sum("leaf").alias("n_leaves"))
    chained = blocks.select("key", "conv_id").join(chains, "conv_id").groupBy("key").agg(sums.alias("sums"))
    below = _by_turn(classes.drop("sums").join(chained, "key"), size, {"chains": F.sum("sums.chains"), "n_leaves": F.sum("sums.n_leaves")})
    below = below.select("key", "chains", "n_leaves").union(chains.agg(F.sum("chain"), F.sum("leaf")).select(F.lit(ROOT), "*"))

    salt = F.pmod(F.xxhash64("key"), F.lit(_SALTS))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"), F.collect_set(salt).alias("salts"))
    children = written(children.join(nodes.select("key", F.col("conv_id").alias("parent_conv_id")), "key"), "trie-parents")
    parents = children.select(F.col("key").alias("parent"), "parent_conv_id", F.explode("salts").alias("salt"))

    rest = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    out = nodes.withColumn("own", F.sum("saved").over(rest)).join(chains.select("conv_id", "chain"), "conv_id").join(below, "key")
    out = out.join(children.select("key", "n_children"), "key", "left").withColumn("salt", salt).join(parents, ["parent", "salt"], "left")
    return out.select(
        "key", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
        (F.col("own") + F.col("chains") - F.col("chain")).alias("saved_bytes"),
    ), ends


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of a key as comma-joined text, cut into pieces."""
    for batch in batches:
        key, first, ids, out = None, None, [], []
        for own, conversation in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != key or len(ids) * 20 > _PIECE_CHARS:
                out += [(key, first, ",".join(ids))] if ids else []
                key, first, ids = own, conversation, []
            ids.append(str(conversation))
        out += [(key, first, ",".join(ids))] if ids else []
        if out:
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), (pa.string(), batch.schema.field(1).type, pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "first", "ids"])


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, state, done = None, None, []
    for batch in batches:
        for own, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != key:
                done += [(key, state.hexdigest())] if state else []
                key, state = own, sha256(ids.encode())
            else:
                state.update(f",{ids}".encode())
        if len(done) > _ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["key", "digest"])
            done = []
    if state:
        done.append((key, state.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["key", "digest"])


def digest_of_ends(ends: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids, ascending and comma-joined.

    Ids are sorted and joined in ranges, so a node with very many is spread over the
    cluster.  Only the joined text of a node passes through one task, piece by piece.
    """
    ranges = ends.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    pieces = ranges.mapInArrow(_pieces, f"key string, first {dict(ends.dtypes)['conv_id']}, ids string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").select("key", "ids").mapInArrow(_joined_digests, "key string, digest string")
