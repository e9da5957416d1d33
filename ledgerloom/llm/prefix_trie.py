"""Prefix trie over conversations: what they share turn by turn, and what that would save.

Conversations with equal turns are brought together first; the distinct turn sequences are then
sorted and cut into prefix shards of bounded size, whatever prefix is popular. Each shard is packed
into a double array over its own dense turn ids: from state ``s``, turn ``c`` leads to state
``BASE[s] + c`` if ``CHECK`` names ``s`` there. Walking every sequence through it gives the shard's
nodes and their counts.

Only the nodes along a cut lie in several shards. Each node is owned by the first of them, so that
children, leaves and texts count once, and the shards' shares of such a node add up.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_root

#: Turns in one prefix shard; a longer conversation has a shard of its own.
SHARD_TURNS = 1 << 18
#: Nodes along cuts are sent to every task up to this many (about 50 bytes each).
BROADCAST_NODES = 500_000
_IDS_AT_ONCE = 1 << 14
_TRIED_SLOTS = 64
_EMPTY_SHA = hashlib.sha256(b"").hexdigest()

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
          "saved_tokens bigint, ends_sha256 string, node_key binary, parent_key binary")


def turn_lists(conversations: DataFrame) -> DataFrame:
    """(conv_id, keys, words) per conversation of ``conversations`` (conv_id, turn, role, text).

    ``keys`` has 16 bytes for every turn, equal for turns of equal role and text, and ``words`` the
    number of words in its text. Turns are ordered by number, missing numbers first; turns of equal
    number by role, then text, and repeated rows stay. Null roles and texts are empty; rows without
    a conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", role.alias("role"), text.alias("text"))
    placed = turns.withColumn("place", F.row_number().over(W.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")))
    key = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text"))))
    short = placed.select("conv_id", F.struct("place", key.alias("key"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("t"))
    lists = short.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return lists.select("conv_id", F.col("t.key").alias("keys"), F.col("t.words").alias("words"))


def _id_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of each sequence as comma-joined text, from rows (a, b, conv_id) in that order."""
    rows: list[tuple] = []
    current, first, ids = None, None, []
    for batch in batches:
        for a, b, conv in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) != current or len(ids) == _IDS_AT_ONCE:
                if ids:
                    rows.append((*current, first, ",".join(ids)))
                current, first, ids = (a, b), conv, []
            ids.append(str(conv))
        yield pa.record_batch(list(zip(*rows)) or [[]] * 4, schema=_ID_TEXTS)
        rows = []
    if ids:
        yield pa.record_batch([[x] for x in (*current, first, ",".join(ids))], schema=_ID_TEXTS)


_ID_TEXTS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
_DIGESTS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per sequence, from rows of ``_id_texts`` sorted by sequence and first id."""
    current, digest, rows = None, None, []
    for batch in batches:
        for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (a, b) == current:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                rows.append((*current, digest.hexdigest()))
            current, digest = (a, b), hashlib.sha256(ids.encode())
        yield pa.record_batch(list(zip(*rows)) or [[]] * 3, schema=_DIGESTS)
        rows = []
    if digest:
        yield pa.record_batch([[x] for x in (*current, digest.hexdigest())], schema=_DIGESTS)


def _shared(a: list[bytes] | None, b: list[bytes] | None) -> int:
    """Turns that two sequences begin with alike; -1 if there is only one."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def pack(sequences: list[list[int]]) -> tuple[array, array]:
    """BASE and CHECK of the trie over sorted ``sequences`` of dense turn ids; state 0 is the root, -1 in CHECK is free."""
    base, check = array("q", [0]), array("q", [-2])
    free = 1
    open_nodes = [(0, 0, len(sequences), 0)]
    while open_nodes:
        state, lo, hi, depth = open_nodes.pop()
        while lo < hi and len(sequences[lo]) == depth:
            lo += 1
        if lo == hi:
            continue
        starts, last = [lo], sequences[lo][depth]
        for i in range(lo + 1, hi):
            if sequences[i][depth] != last:
                starts.append(i)
                last = sequences[i][depth]
        turns = [sequences[i][depth] for i in starts]
        least, most = min(turns), max(turns)
        while free < len(check) and check[free] != -1:
            free += 1
        # The lowest free slot suits any single turn; several need a place that suits all, or the end.
        near = range(free, min(free + _TRIED_SLOTS, len(check)))
        slot = next((i for i in near if all(i - least + c >= len(check) or check[i - least + c] == -1 for c in turns)), len(check))
        at = base[state] = slot - least
        if (more := at + most + 1 - len(check)) > 0:
            base.extend([0] * more)
            check.extend([-1] * more)
        for c, a, b in zip(turns, starts, [*starts[1:], hi]):
            check[at + c] = state
            open_nodes.append((at + c, a, b, depth + 1))
    return base, check


def _shard_nodes(rows: list[tuple], before: list[bytes] | None, after: list[bytes] | None) -> pa.RecordBatch:
    """Nodes of one prefix shard: sorted rows (keys, words, n, conv_id, digest) between two sequences of other shards."""
    ids: dict[bytes, int] = {}
    sequences = [[ids.setdefault(k, len(ids)) for k in keys] for keys, *_ in rows]
    base, check = pack(sequences)

    size = len(check)
    members, smallest, depths = array("q", [0]) * size, [None] * size, array("q", [0]) * size
    children, leaves, spoken, saved = (array("q", [0]) * size for _ in range(4))
    digests: list[str | None] = [None] * size
    order = [0]
    for sequence, (keys, words, n, conv, digest) in zip(sequences, rows):
        left = sum(words)
        states, state = [0], 0
        for c in sequence:
            step = base[state] + c
            assert check[step] == state
            states.append(step)
            state = step
        for depth, s in enumerate(states):
            if depth and smallest[s] is None:
                order.append(s)
                depths[s] = depth
                spoken[s] = words[depth - 1]
            if depth > 1:
                left -= words[depth - 2]
            members[s] += n
            saved[s] += n * left
            if smallest[s] is None or conv < smallest[s]:
                smallest[s] = conv
        digests[state] = digest

    along = lambda row, depth: [0, *_walk(base, sequences[row])][: depth + 1]
    elsewhere = set(along(0, _shared(before, rows[0][0])))
    cut_after = _shared(rows[-1][0], after)
    goes_on = along(-1, len(sequences[-1]))[-1] if cut_after == len(sequences[-1]) else None
    # Children come after their parents, so going back adds up subtrees.
    below = array("q", [0]) * size
    for s in reversed(order):
        owned = s not in elsewhere
        if owned:
            below[s] += spoken[s]
            if not children[s] and s != goes_on:
                leaves[s] += 1
        saved[s] -= below[s]
        if s:
            parent = check[s]
            below[parent] += below[s]
            leaves[parent] += leaves[s]
            children[parent] += owned

    keys_of: dict[int, bytes] = {}
    for row, depth in ((0, len(elsewhere) - 1), (-1, cut_after)):
        digest = hashlib.md5()
        for i, s in enumerate(along(row, depth)):
            if i:
                digest.update(rows[row][0][i - 1])
            keys_of[s] = digest.digest()
    parents = [check[s] if s else None for s in order]
    return pa.record_batch([
        [smallest[s] for s in order], [depths[s] for s in order], [None if p is None else smallest[p] for p in parents],
        *[[of[s] for s in order] for of in (members, children, leaves, saved)],
        [digests[s] for s in order], [keys_of.get(s) for s in order], [keys_of.get(p) for p in parents]], schema=_NODE_BATCH)


_NODE_BATCH = pa.schema([*[(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *_COUNTS)],
                         ("ends_sha256", pa.string()), ("node_key", pa.binary()), ("parent_key", pa.binary())])


def _walk(base: array, sequence: list[int]) -> Iterator[int]:
    state = 0
    for c in sequence:
        state = base[state] + c
        yield state


def _nodes(shard_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Nodes of a sorted partition, shard by shard; its first row also names the sequences around the partition."""
        rows, turns, before, end = [], 0, None, None
        for batch in batches:
            for *row, ahead, behind, first in zip(*(c.to_pylist() for c in batch.columns)):
                if first:
                    before, end = ahead, behind
                if turns >= shard_turns:
                    yield _shard_nodes(rows, before, row[0])
                    before, rows, turns = rows[-1][0], [], 0
                rows.append(row)
                turns += len(row[0]) + 1
        if rows:
            yield _shard_nodes(rows, before, end)

    return run


def prefix_nodes(lists: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Nodes of the prefix trie over ``lists`` (conv_id, keys, words, as from ``turn_lists``; conv_id is never null).

    A node is a distinct sequence of first turns; the root is the empty one. Its members are the
    conversations that begin with it. Per node:

    * ``conv_id`` (the smallest member), ``depth`` and ``parent_conv_id``, which together name nodes;
    * ``n_convs`` members, ``n_children``, and ``n_leaves`` childless nodes in its subtree, itself included;
    * ``saved_tokens``: words that need not be read again if each node's last text is read once for
      all members, summed over the subtree;
    * ``ends_sha256`` over the ids of the members that end here, ascending and comma-joined.

    Without conversations there are no nodes.
    """
    checkpoint_root(lists.sparkSession)
    named = lists.select("conv_id", "keys", "words", F.xxhash64("keys").alias("a"), F.xxhash64(F.lit(1), "keys").alias("b")).checkpoint()
    # A sequence may end any number of conversations, so their ids are joined in pieces.
    ends = (named.select("a", "b", F.col("conv_id").cast("long").alias("conv_id")).repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
            .mapInArrow(_id_texts, "a bigint, b bigint, first bigint, ids string")
            .repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_id_digests, "a bigint, b bigint, ends_sha256 string"))
    distinct = named.groupBy("a", "b").agg(F.first("keys").alias("keys"), F.first("words").alias("words"),
                                           F.count(F.lit(1)).alias("n"), F.min("conv_id").cast("long").alias("conv_id"))
    ranged = (distinct.join(ends, ["a", "b"]).select("keys", "words", "n", "conv_id", "ends_sha256")
              .repartitionByRange("keys").sortWithinPartitions("keys").withColumn("piece", F.spark_partition_id()).checkpoint())

    # The sequences next to each partition: one row per partition.
    along = W.orderBy("piece")
    edges = ranged.groupBy("piece").agg(F.min("keys").alias("least"), F.max("keys").alias("most")).select(
        F.col("piece").alias("of_piece"), F.col("least").alias("first_keys"), F.lag("most").over(along).alias("ahead"), F.lead("least").over(along).alias("behind"))
    marked = ranged.join(F.broadcast(edges), (F.col("piece") == F.col("of_piece")) & (F.col("keys") == F.col("first_keys")), "left")
    found = marked.select("keys", "words", "n", "conv_id", "ends_sha256", "ahead", "behind", F.col("of_piece").isNotNull().alias("first")).mapInArrow(
        _nodes(shard_turns), _NODES).checkpoint()

    cut = found.where(F.col("node_key").isNotNull()).groupBy("node_key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in _COUNTS], F.max("ends_sha256").alias("ends_sha256"), F.first("parent_key").alias("parent_key")).checkpoint()
    nodes = found.where(F.col("node_key").isNull()).unionByName(cut.select(*found.columns))
    parents = cut.select(F.col("node_key").alias("of_key"), F.col("conv_id").alias("whole_parent"))
    if parents.count() <= BROADCAST_NODES:
        parents = F.broadcast(parents)
    return nodes.join(parents, F.col("parent_key") == F.col("of_key"), "left").select(
        "conv_id", "depth", F.coalesce("whole_parent", "parent_conv_id").alias("parent_conv_id"), *_COUNTS,
        F.coalesce("ends_sha256", F.lit(_EMPTY_SHA)).alias("ends_sha256"))
