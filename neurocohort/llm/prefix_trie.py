"""Which conversations begin alike: a tree of shared openings, and what sharing them saves.

Every turn gets a number of fixed width, and a conversation becomes the bytes
of its turns' numbers, most significant first. An adaptive radix tree over such
keys has one branch per differing byte: chains without a branch are compressed
to one node, and a node's layout grows with its branches. A node of the wanted
tree is a place in it where a turn ends.

Keys are sorted across the cluster and cut into trees of bounded size, however
many conversations open alike. Only the openings of a tree's first and last
conversation can go on in its neighbours. Those few nodes are added up
afterwards; all others are finished where they are found.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neurocohort.session import materialize

WIDTH = 16  # bytes of a turn's number: so much of a SHA-256 that different turns do not meet
TREE_BYTES = 1 << 24  # of keys and ids in one tree, which takes some ten times as much memory
SMALL, MEDIUM = 16, 48  # branches that the first two layouts of a node hold

NODE = (
    "part int, tree int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, "
    "ends_sha256 string, node binary, parent binary, bytes_before long, bytes_to long, closes boolean, ends string"
)
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
NO_IDS = hashlib.sha256().hexdigest()


class Node:
    """A node of the radix tree: the bytes that lead to it, its branches and the conversations that end here.

    Up to 16 branches are a sorted list of bytes, up to 48 an index of 256
    places into a short list, and more a list with a place for every byte.
    """

    __slots__ = ("path", "labels", "children", "members", "n", "low", "tops", "leaves", "below", "sizes")

    def __init__(self, path: bytes, members: tuple | None = None):
        self.path, self.members = path, members
        self.labels: bytearray | None = bytearray()
        self.children: list[Node | None] = []

    def child(self, label: int) -> Node | None:
        if self.labels is None:
            return self.children[label]
        at = self.labels[label] - 1 if len(self.labels) == 256 else self.labels.find(label)
        return self.children[at] if at >= 0 else None

    def put(self, node: Node) -> None:
        """Add a branch, or replace the one with the same first byte."""
        label, count = node.path[0], len(self.children)
        if self.labels is None:
            self.children[label] = node
        elif len(self.labels) == 256:
            if self.labels[label]:
                self.children[self.labels[label] - 1] = node
            elif count < MEDIUM:
                self.children.append(node)
                self.labels[label] = count + 1
            else:
                self.children = [self.children[at - 1] if at else None for at in self.labels]
                self.labels = None
                self.children[label] = node
        elif (at := self.labels.find(label)) >= 0:
            self.children[at] = node
        elif count < SMALL:
            at = bisect(self.labels, label)
            self.labels.insert(at, label)
            self.children.insert(at, node)
        else:
            places = bytearray(256)
            for at, known in enumerate(self.labels):
                places[known] = at + 1
            self.labels = places
            self.put(node)

    def branches(self) -> Iterator[Node]:
        return filter(None, self.children)


def _common(one: bytes, other: bytes) -> int:
    """How many bytes two strings share at their start."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, members: tuple) -> None:
    """Add a key, which must be new, with (number, smallest id, ids as text, text sizes) of its conversations."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            node.put(Node(key[at:], members))
            return
        if not key.startswith(below.path, at):
            same = _common(below.path, key[at : at + len(below.path)])
            fork = Node(below.path[:same])
            node.put(fork)
            below.path = below.path[same:]
            fork.put(below)
            below = fork
        node, at = below, at + len(below.path)
    node.members = members


def _summarise(root: Node) -> None:
    """Fill in each node's number of conversations, smallest id, turns next below, leaves and bytes saved below."""
    order, stack = [], [(root, 0)]
    while stack:
        node, start = stack.pop()
        order.append((node, start))
        stack.extend((below, start + len(node.path)) for below in node.branches())
    for node, start in reversed(order):
        count, low, _, sizes = node.members or (0, None, None, None)
        tops = leaves = saved = 0
        end = start + len(node.path)
        for below in node.branches():
            first, last = end // WIDTH, (end + len(below.path)) // WIDTH
            count += below.n
            low = below.low if low is None else min(low, below.low)
            sizes = sizes or below.sizes
            tops += 1 if last > first else below.tops
            leaves += below.leaves
            saved += below.below + (below.n - 1) * sum(below.sizes[first:last])
        node.n, node.low, node.tops, node.leaves, node.below, node.sizes = count, low, tops, leaves or 1, saved, sizes


def turn_nodes(root: Node, first: bytes, last: bytes) -> Iterator[tuple]:
    """The columns of ``NODE`` from ``depth`` on, for each place where a turn ends.

    Nodes that lead to the ``first`` or ``last`` key may go on in other trees
    and get what is needed to add them up: their own number and their parent's,
    the bytes of text up to them, whether the last key ends there, and the ids.
    """
    _summarise(root)
    stack = [(root, 0, None, hashlib.sha256(), 0, True, True)]
    while stack:
        node, start, parent, known, bytes_to, on_first, on_last = stack.pop()
        end = start + len(node.path)
        begin = start // WIDTH + 1 if node is not root else 0
        stop = end // WIDTH
        sizes = node.sizes or []
        edge = on_first or on_last
        saved = node.below + (node.n - 1) * sum(sizes[max(begin - 1, 0) : stop])
        path = (first if on_first else last) if edge else b""
        for depth in range(begin, stop + 1):
            size = sizes[depth - 1] if depth else 0
            here = node.members if depth * WIDTH == end else None
            above = known.digest() if known and depth else None
            if edge:
                known = known.copy()
                known.update(path[(depth - 1) * WIDTH : depth * WIDTH] if depth else b"")
                bytes_to += size
            yield (
                depth, node.low, parent, node.n, 1 if depth < stop else node.tops, node.leaves, saved,
                None if edge else (hashlib.sha256(here[2].encode()).hexdigest() if here else NO_IDS),
                known.digest() if edge else None, above, bytes_to - size if edge else None, bytes_to if edge else None,
                (depth * WIDTH == len(last) and on_last) if edge else None, here[2] if edge and here else None,
            )
            saved -= (node.n - 1) * size
            parent = None if edge else node.low
            known = known if edge else None
        for below in node.branches():
            then_first = on_first and len(first) > end and first[end] == below.path[0]
            then_last = on_last and len(last) > end and last[end] == below.path[0]
            stack.append((below, end, parent, known, bytes_to, then_first, then_last))


def _build(tree_bytes: int):
    """Build trees of about ``tree_bytes`` from conversations sorted by key and id."""
    types = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(name, types[kind]) for name, kind in (column.split() for column in NODE.split(", "))])
    packed = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tree, held = 0, 0, 0
        keys: list[tuple[bytes, list, list]] = []

        def grown() -> Iterator[pa.RecordBatch]:
            root, rows = Node(b""), []
            for key, ids, sizes in keys:
                insert(root, key, (len(ids), ids[0], ",".join(map(str, ids)), sizes))
            for row in turn_nodes(root, keys[0][0], keys[-1][0]):
                rows.append((part, tree, *row))
                if len(rows) == 10_000:
                    yield packed(rows)
                    rows = []
            if rows:
                yield packed(rows)

        for batch in batches:
            for part, conv_id, key, sizes in zip(*(column.to_pylist() for column in batch.columns)):
                if held > tree_bytes:
                    yield from grown()
                    keys, held, tree = [], 0, tree + 1
                if not keys or keys[-1][0] != key:
                    keys.append((key, [], sizes))
                    held += len(key) * 2
                keys[-1][1].append(conv_id)
                held += 40
        if keys:
            yield from grown()

    return run


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of ids that arrive in pieces, in order."""
    node, digest = None, hashlib.sha256()
    schema = pa.schema([("_ended", pa.binary()), ("ends_sha256", pa.string())])
    done = lambda: pa.RecordBatch.from_pylist([{"_ended": node, "ends_sha256": digest.hexdigest()}], schema)
    for batch in batches:
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != node:
                if node is not None:
                    yield done()
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
    if node is not None:
        yield done()


def _keys(turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv_id, key, sizes) of every conversation."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    number = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * WIDTH)
    place = F.struct(F.col(turn_col).isNotNull().alias("placed"), F.col(turn_col).alias("turn"), number.alias("number"), F.octet_length(text).cast("long").alias("size"))
    given = turns.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id"), place.alias("turn"))
    keyed = given.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    keyed = keyed.select("conv_id", F.unhex(F.array_join("turns.number", "")).alias("key"), F.col("turns.size").alias("sizes"))
    if conversations is None:
        return keyed
    every = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("_all")).distinct()
    empty = [F.coalesce("key", F.lit(b"")).alias("key"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes")]
    return every.join(keyed, F.col("_all") == F.col("conv_id"), "full").select(F.coalesce("conv_id", "_all").alias("conv_id"), *empty)


def _joined_edges(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes at the edges of trees added up, and (part, tree, node, conv_id): their smallest ids for each tree's own nodes.

    Where a tree's first conversation opens like the last one of the tree
    before, both have counted the nodes of that opening.
    """
    edges = found.where("node is not null")
    trees = Window.partitionBy("node").orderBy("part", "tree")
    edges = edges.withColumn("before", F.lag("closes").over(trees))
    opening = edges.where("before is not null").groupBy("part", "tree").agg(F.max(F.struct("depth", "bytes_to", "before")).alias("opening"))
    opening = opening.select(F.col("part").alias("_part"), F.col("tree").alias("_tree"), "opening")
    edges = edges.join(opening, (F.col("part") == F.col("_part")) & (F.col("tree") == F.col("_tree")), "left")
    again = F.col("before").isNotNull()
    joined = edges.groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        (F.sum("n_children") - F.count_if(again & (F.col("opening.depth") > F.col("depth")))).alias("n_children"),
        (F.sum("n_leaves") - F.count_if(again & F.col("opening.before"))).alias("n_leaves"),
        (F.sum("saved_bytes") + F.sum(F.when(again, F.col("opening.bytes_to") - F.col("bytes_before")).otherwise(0))).alias("saved_bytes"),
    )
    smallest = joined.select(F.col("node").alias("_node"), F.col("conv_id").alias("_low"))
    return joined, edges.select("part", "tree", "node").join(smallest, F.col("node") == F.col("_node")).select(
        F.col("part").alias("_part"), F.col("tree").alias("_tree"), "_node", "_low"
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    tree_bytes: int = TREE_BYTES,
) -> DataFrame:
    """One row per distinct opening of conversations: its first ``depth`` turns, from none on.

    ``conv_id`` is the smallest id among the ``n_convs`` conversations that open
    so, ``parent_conv_id`` that of the opening one turn shorter, ``n_children``
    counts those one turn longer and ``n_leaves`` those in the subtree that no
    conversation continues. ``saved_bytes`` is what storing each opening of the
    subtree once saves: the bytes of its last text, for all conversations but
    one. ``ends_sha256`` is the digest of the ids, in order and joined by
    commas, of the conversations that end here.

    Turns are taken in the order of ``turn_col``, nulls first; ties follow an
    order that depends on their content alone. Null roles and texts count as
    empty, and rows without a conversation id belong to none. ``conversations``
    may name further ids, which have no turns. An empty table gives no rows. A
    task holds the numbers of one conversation's turns, never their texts.
    """
    parts = turns.sparkSession.conf.get("spark.sql.shuffle.partitions")
    keyed = _keys(turns, conversations, id_col, turn_col, role_col, text_col).repartitionByRange(int(parts), "key", "conv_id")
    ordered = keyed.sortWithinPartitions("key", "conv_id").select(F.spark_partition_id().alias("part"), "conv_id", "key", "sizes")
    found = materialize(ordered.mapInArrow(_build(tree_bytes), NODE), "prefix-trees")

    edges, names = _joined_edges(found)
    ended = found.where("ends is not null").repartition("node").sortWithinPartitions("node", "part", "tree")
    ended = ended.select("node", "ends").mapInArrow(_digest_ids, "_ended binary, ends_sha256 string")
    above = edges.select(F.col("node").alias("_node"), F.col("conv_id").alias("_low"))
    edges = edges.join(above, F.col("parent") == F.col("_node"), "left").join(ended, F.col("node") == F.col("_ended"), "left")
    own = found.where("node is null")
    same_tree = (F.col("part") == F.col("_part")) & (F.col("tree") == F.col("_tree")) & (F.col("parent") == F.col("_node"))
    shown = lambda parent, ends: ["conv_id", "depth", parent.alias("parent_conv_id"), *COUNTS, ends.alias("ends_sha256")]
    return (
        edges.select(*shown(F.col("_low"), F.coalesce("ends_sha256", F.lit(NO_IDS))))
        .unionByName(own.where("parent is null").select(*shown(F.col("parent_conv_id"), F.col("ends_sha256"))))
        .unionByName(own.where("parent is not null").join(names, same_tree).select(*shown(F.col("_low"), F.col("ends_sha256"))))
    )
