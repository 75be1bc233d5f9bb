"""Near-duplicate classes: documents linked by the Jaccard similarity of their word shingles.

Candidates. A shingle that only one set holds is in no overlap, so a set with more than a
quarter of such shingles has no partner at all. One pass finds these sets, and only the others
go on; texts that share a passage or a chance phrase thus don't meet. Shingles are put in one order, widely shared ones last. Two sets as similar as
asked for share one of their first few shingles, so documents are dealt out by these, and only
documents of compatible size under one shingle can link. Small groups are compared in full.
In a large group each document is first compared with a few others, which joins most copies
into classes; what is then still apart is laid out in tiles by size, and tiles are compared
with each other unless they are one class already.

Comparison. Each set has a bitmap in which every shingle flips one bit. Bits that differ
between two bitmaps are at most the shingles that differ, which bounds the overlap from above;
only pairs within the bound have their sorted sets intersected. So the bitmaps save work, and
never lose a link."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.components import components
from sitepulse.llm.scratch import Scratch
from sitepulse.llm.words import U64, Words, mix, slices

WORDS = 5
#: Least similarity, in percent.
PERCENT = 75
#: Shingles held by one in so many documents come last in the order.
COMMON = 30_000
#: Groups up to this size are compared in full at once.
SMALL = 8
#: A pair under several shingles is looked for among so many of each document's groups.
FIRST_GROUPS = 16
#: Random orders in which the documents of large groups meet their neighbours.
ORDERS = 8
#: Shingles under which they do so.
MEETINGS = 8
#: Bits of the filter that picks the texts to compare; fixed, so it fits any task.
FILTER_BITS = 1 << 26
#: Documents of a tile.
TILE = 128
PART_POSTINGS = 2_000_000
#: Characters of text for each part of the postings, so that a part fits into a task.
PART_TEXT = 1 << 26
LEAST_PARTS = 16
#: Eighths of all shingles that tell whether a set can have a partner; over a quarter of all.
COUNTED = 3
BLOCK_ROWS = 30_000
PACKED = "part int, kind int, a binary, b binary, c binary"
POSTINGS, ROWS, PAIRS, GROUPS = range(4)
#: Size bands: a similar set is at most this many bands away.
BAND = np.log(4 / 3) / 4


def sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingles of each row."""
    hashes, owner = Words(column).shingles(WORDS)
    order = np.argsort(owner, kind="stable")
    parts = np.split(hashes[order], np.searchsorted(owner[order], np.arange(1, len(column))))
    out = []
    for x in parts[: len(column)]:
        x = np.sort(x)
        out.append(x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x)
    return out


def bitmap(shingles: np.ndarray) -> bytes:
    """Each shingle flips one bit; between four and eight bits a shingle, and 512 at least, so
    that few shingles fall on the same bit."""
    bits = max(512, 4 << int(len(shingles)).bit_length())
    flips = np.bincount((shingles & U64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def fold(bits: np.ndarray, size: int) -> np.ndarray:
    """The bitmap of the same set at a smaller size; ``bits`` has bitmaps as rows of bytes."""
    while bits.shape[1] > size:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


def close(a: np.ndarray, b: np.ndarray, differing: np.ndarray) -> np.ndarray:
    """Whether sets of sizes a and b can be similar if at least ``differing`` shingles are in
    only one of them: overlap <= (a + b - differing) / 2."""
    total = a + b
    return 100 * (total - differing) >= PERCENT * (total + differing)


def common_shingles(documents: DataFrame) -> np.ndarray:
    """Widely shared shingles, the most shared last.

    A shingle held by one in ``COMMON`` of all documents is so in some task, so tasks report
    only theirs; there are at most ``COMMON`` times a mean set's size of them. Missing one
    costs time, not links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0

        def flush() -> pa.RecordBatch:
            shingles, n = np.unique(np.concatenate(waiting), return_counts=True)
            often = n >= max(2, len(waiting) / COMMON)
            return pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(n[often])], names=["shingle", "n"])

        for whole in batches:
            for batch in slices(whole, "_text"):
                waiting += sets(batch.column("_text"))
                count += sum(map(len, waiting[-batch.num_rows :]))
                if count > 3_000_000:
                    yield flush()
                    waiting, count = [], 0
        if waiting:
            yield flush()

    found = documents.select("_text").mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    least = max(SMALL, documents.count() / COMMON)
    got = found.filter(F.col("n") >= least).toArrow()
    shingles, n = got["shingle"].to_numpy().view(U64), got["n"].to_numpy()
    return shingles[np.lexsort((shingles, n))]


def _fingerprint(shingles: np.ndarray) -> int:
    """Number of a set; 0 for the empty one."""
    if not len(shingles):
        return 0
    return int(mix(np.array([np.bitwise_xor.reduce(mix(shingles + U64(7))) + U64(len(shingles))], U64)).view(np.int64)[0])


def sets_with_partners(documents: DataFrame, parts: int) -> DataFrame:
    """(_set): fingerprints of the sets that can be similar to another one.

    Only ``COUNTED`` of 8 parts of all shingles are looked at. Of those of one set, at least
    ``needed`` must be in other sets too, or more than a quarter of it is its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting, count = set(), [], 0

        def flush() -> pa.RecordBatch:
            keys, owners = np.concatenate([x for _, x, _ in waiting]), np.repeat([f for f, _, _ in waiting], [len(x) for _, x, _ in waiting])
            part = (keys >> U64(32)) % U64(parts)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=U64))
            keys, owners = keys.astype(np.uint32)[order], owners.astype(np.int64)[order]
            rows = [(p, POSTINGS, keys[a:b].tobytes(), owners[a:b].tobytes(), b"") for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
            needs = [np.array(x, np.int64).tobytes() for x in zip(*((f, -needed) for f, _, needed in waiting))]
            rows.append((len(waiting) % parts, ROWS, *needs, b""))
            waiting.clear()
            return _packed(rows)

        for whole in batches:
            for batch in slices(whole, "_text"):
                for x in sets(batch.column("_text")):
                    fingerprint = _fingerprint(x)
                    if fingerprint and fingerprint not in seen:
                        seen.add(fingerprint)
                        counted = mix(x)
                        counted = counted[counted % U64(8) < COUNTED]
                        waiting.append((fingerprint, counted, len(counted) - len(x) * (100 - PERCENT) // 100))
                        count += len(counted)
                if count > PART_POSTINGS:
                    yield flush()
                    count = 0
        if waiting:
            yield flush()

    def shared(table: pa.Table) -> pa.Table:
        """How many shingles of each set other sets hold too, and what it needs."""
        kinds = np.asarray(table["kind"])
        rows, needs = table.filter(kinds == POSTINGS), table.filter(kinds == ROWS)
        keys, owners = np.frombuffer(b"".join(rows["a"].to_pylist()), np.uint32), np.frombuffer(b"".join(rows["b"].to_pylist()), np.int64)
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        same = keys[1:] == keys[:-1]
        found, n = np.unique(owners[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(keys) else owners, return_counts=True)
        return pa.table({
            "_set": np.concatenate([found, np.frombuffer(b"".join(needs["a"].to_pylist()), np.int64)]),
            "n": np.concatenate([n.astype(np.int64), np.frombuffer(b"".join(needs["b"].to_pylist()), np.int64)]),
        })

    counts = documents.select("_text").mapInArrow(run, PACKED).groupBy("part").applyInArrow(shared, "_set long, n long")
    return counts.groupBy("_set").agg(F.sum("n").alias("n")).filter("n >= 0").select("_set")


def _deal(common, parts: int, partners):
    """Documents to postings (first shingles in the common order), packed by part. Only sets
    marked in the bitmap ``partners`` have postings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.argsort(common.value)
        late = common.value[place]
        base, seen, block = TaskContext.get().partitionId() << 36, set(), []

        def flush() -> pa.RecordBatch:
            keys, nodes, sizes = (np.concatenate([x[i] for x in block]) for i in range(3))
            part = (keys >> U64(32)) % U64(parts)
            order = np.lexsort((keys, part))
            edges = np.searchsorted(part[order], np.arange(parts + 1, dtype=U64))
            keys, nodes, sizes = keys.astype(np.uint32)[order], nodes[order], sizes[order]
            rows = [(p, POSTINGS, keys[a:b].tobytes(), nodes[a:b].tobytes(), sizes[a:b].tobytes()) for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
            block.clear()
            return _packed(rows)

        for whole in batches:
            for batch in slices(whole, "_text"):
                found, fingerprints, maps = sets(batch.column("_text")), [], []
                for i, x in enumerate(found):
                    n = len(x)
                    fingerprints.append(_fingerprint(x))
                    maps.append(bitmap(x))
                    if not n or fingerprints[-1] in seen or not marked(partners.value, np.array([fingerprints[-1]]))[0]:
                        continue
                    seen.add(fingerprints[-1])
                    if len(late):
                        at = np.minimum(np.searchsorted(late, x), len(late) - 1)
                        last = late[at] == x
                        x = np.concatenate([x[~last], x[last][np.argsort(place[at[last]])]])
                    first = mix(x[: n - -(-PERCENT * n // 100) + 1])
                    block.append((first, _with_lead(base + i, first), np.full(len(first), int(np.log(n) / BAND), np.uint16)))
                facts = batch.drop_columns(["_text"])
                for name, values, kind in (("_node", np.arange(base, base + len(found)), pa.int64()), ("_size", [len(x) for x in found], pa.int64()), ("_set", fingerprints, pa.int64()), ("_bits", maps, pa.binary())):
                    facts = facts.append_column(name, pa.array(values, kind))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, facts.schema) as writer:
                    writer.write_batch(facts)
                yield _packed([(int(base // 1000 % parts), ROWS, sink.getvalue().to_pybytes(), b"", b"")])
                base += len(found)
                if sum(len(x[0]) for x in block) > PART_POSTINGS:
                    yield flush()
        if block:
            yield flush()

    return run


def _with_lead(node: int, first: np.ndarray) -> np.ndarray:
    """(node, lead) of each posting: the document's very first shingle, 0 under that one itself."""
    out = np.stack([np.full(len(first), node, np.int64), np.full(len(first), first[0]).view(np.int64)], 1)
    out[0, 1] = 0
    return out


def _packed(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=["part", "kind", "a", "b", "c"])


def _match(table: pa.Table) -> pa.Table:
    """Candidate pairs of one part's postings, and its large groups."""
    part, kinds = table["part"][0].as_py(), np.asarray(table["kind"])
    out = [(part, ROWS, a, b"", b"") for a in table.filter(kinds == ROWS)["a"].to_pylist()]
    rows = table.filter(kinds == POSTINGS)
    keys, nodes, sizes = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("a", np.uint32), ("b", np.int64), ("c", np.uint16)))
    nodes, leads = nodes.reshape(-1, 2).T
    # Most shingles are in one document alone.
    _, place, many = np.unique(keys, return_inverse=True, return_counts=True)
    keep = many[place] > 1
    keys, nodes, leads, sizes, many = keys[keep], nodes[keep], leads[keep], sizes[keep].astype(np.int32), many[place[keep]]
    # Under each shingle by size, and in a random order. The shingles of a part share one, so
    # that a document meets the same few others under all of them.
    order = np.lexsort((mix(nodes.view(U64) * U64(31) + U64(part % ORDERS)), sizes, keys))
    keys, nodes, leads, sizes, many = keys[order], nodes[order], leads[order], sizes[order], many[order]
    # Documents of large groups meet their neighbours under some shingles only, about as many
    # for long texts as for short ones.
    postings = np.exp(sizes * BAND) * (100 - PERCENT) / 100
    some = (many <= SMALL) | (mix(keys) % np.maximum(1, postings / MEETINGS).astype(U64) == 0)
    all_keys, all_nodes, all_sizes, all_many = keys, nodes, sizes, many
    keys, nodes, leads, sizes, many = keys[some], nodes[some], leads[some], sizes[some], many[some]
    pairs = []
    for lag in range(1, SMALL):
        same = (keys[lag:] == keys[:-lag]) & (sizes[lag:] - sizes[:-lag] <= 4)
        # Two documents with the same lead meet under it, and need not under other shingles.
        same &= np.where(many[lag:] <= SMALL, (leads[lag:] != leads[:-lag]) | (leads[lag:] == 0), lag <= 2)
        a, b = nodes[:-lag][same], nodes[lag:][same]
        pairs.append(np.stack([np.minimum(a, b), np.maximum(a, b), many[lag:][same] <= SMALL]))
    a, b, full = np.concatenate(pairs, 1) if pairs else np.zeros((3, 0), np.int64)
    order = np.lexsort((-full, b, a))
    a, b, full = a[order], b[order], full[order]
    new = np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else np.zeros(0, bool)
    out.append((part, PAIRS, a[new].tobytes(), b[new].tobytes(), full[new].astype(np.int64).tobytes()))
    large = all_many > SMALL
    group = all_keys[large].astype(np.int64) * 100_000 + part
    out.append((part, GROUPS, group.tobytes(), all_nodes[large].tobytes(), all_sizes[large].astype(np.int64).tobytes()))
    return pa.Table.from_batches([_packed(out)])


def _unpacked(found: DataFrame, kind: int, names: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*[batch.column(i).to_pylist() for i in range(3)]):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, np.int64)) for x in row], names=names)

    return found.filter(F.col("kind") == kind).select("a", "b", "c").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _unpacked_rows(found: DataFrame, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.column(0).to_pylist():
                yield from pa.ipc.open_stream(x).read_all().to_batches()

    return found.filter(F.col("kind") == ROWS).select("a").mapInArrow(run, schema)


def _differing(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Differing bits of each pair of bitmaps, the larger one folded to the other's size."""
    out = np.zeros(len(a), np.int64)
    sizes = np.array([min(len(x), len(y)) for x, y in zip(a, b)])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        rows = []
        for side in (a, b):
            folded = np.zeros((len(at), size), np.uint8)
            lengths = np.array([len(side[i]) for i in at])
            for n in np.unique(lengths):
                own = np.flatnonzero(lengths == n)
                folded[own] = fold(np.frombuffer(b"".join(side[at[i]] for i in own), np.uint8).reshape(-1, n), size)
            rows.append(folded)
        out[at] = np.bitwise_count(rows[0] ^ rows[1]).sum(1)
    return out


def _bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b, full, size_a, size_b, bits_a, bits_b) whose bitmaps allow a link."""
    for batch in batches:
        differing = _differing(batch.column(5).to_pylist(), batch.column(6).to_pylist())
        ok = close(np.asarray(batch.column(3)), np.asarray(batch.column(4)), differing)
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(differing)], names=["a", "b", "full", "differing"]).filter(pa.array(ok))


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs across two tiles, of different classes, whose bitmaps allow a link.

    A pair that is known to meet in an earlier group too is left to that one; it always comes
    out of the first group that both documents are in."""
    for batch in batches:
        for group, left, right in zip(*(batch.column(i).to_pylist() for i in range(3))):
            width = min(len(x["bits"]) for x in left + right)
            (a, sa, ca, ga, ba), (b, sb, cb, gb, bb) = (
                (*(np.array([x[c] for x in t]) for c in ("set", "size", "class", "groups")), np.concatenate([fold(np.frombuffer(x["bits"], np.uint8)[None], width) for x in t]))
                for t in (left, right)
            )
            for i in range(len(a)):
                ok = np.flatnonzero((cb != ca[i]) & close(sa[i], sb, np.bitwise_count(bb ^ ba[i]).sum(1, dtype=np.int64)))
                if len(ok):
                    earlier = ga[i][ga[i] < group]
                    ok = ok[~(gb[ok][:, :, None] == earlier).any((1, 2))]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a[i], b[ok])), pa.array(np.maximum(a[i], b[ok]))], names=["a", "b"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b, text_a, text_b) whose sets are similar by exact intersection."""
    for whole in batches:
        for batch in slices(whole, "text_a"):
            ok = []
            for x, y in zip(sets(batch.column("text_a")), sets(batch.column("text_b"))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))


def near_duplicate_classes(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, row_hash, n_shingles, component, representative) for every document.

    Documents link when their shingles' Jaccard similarity is at least ``PERCENT``; component
    is the least key reachable by links, the own one included. One text of each component
    represents it: that of the least key, then of the least row_hash, which is
    ``row_hash(key, text)``. Texts are lower-cased (A-Z); fewer than ``WORDS`` words are one
    shingle; null, empty and blank texts have none and link with nothing. Null keys count
    only where a component has no other."""
    spark = documents.sparkSession
    scratch = Scratch(spark, "jaccard")
    rows = documents.select(F.col(key).alias("_key"), row_hash(F.col(key), F.col(text)).alias("_row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    size = rows.agg(F.sum(F.length("_text"))).first()[0] or 0
    parts = max(LEAST_PARTS, size // PART_TEXT)
    partners = marks(sets_with_partners(rows, parts), "_set")
    common = spark.sparkContext.broadcast(common_shingles(rows))
    found = scratch.keep("found", rows.mapInArrow(_deal(common, parts, partners), PACKED).groupBy("part").applyInArrow(_match, PACKED))
    key_type = rows.schema["_key"].dataType.simpleString()
    nodes = scratch.keep("nodes", _unpacked_rows(found, f"_key {key_type}, _row long, _node long, _size long, _set long, _bits binary"))
    # Equal sets are one vertex, whose text is that of one of its documents.
    vertices = scratch.keep("vertices", nodes.filter("_size > 0").groupBy("_set").agg(F.min("_row").alias("_row"), F.first("_size").alias("size"), F.first("_bits").alias("bits")))

    set_of = lambda n: nodes.select(F.col("_node").alias(f"node_{n}"), F.col("_set").alias(n))
    bits_of = lambda n: vertices.select(F.col("_set").alias(n), F.col("size").alias(f"size_{n}"), F.col("bits").alias(f"bits_{n}"))
    pairs = _unpacked(found, PAIRS, ["node_a", "node_b", "full"]).groupBy("node_a", "node_b").agg(F.max("full").alias("full"))
    pairs = pairs.join(set_of("a"), "node_a").join(set_of("b"), "node_b").filter("a <> b")
    pairs = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("full").alias("full"))
    close_pairs = pairs.join(bits_of("a"), "a").join(bits_of("b"), "b").select("a", "b", "full", "size_a", "size_b", "bits_a", "bits_b").mapInArrow(_bounded, "a long, b long, full long, differing long")
    # Of a large group's pairs the closest few of each text join most copies.
    rank = F.row_number().over(Window.partitionBy("a", "full").orderBy("differing", "b"))
    first = close_pairs.withColumn("rank", rank).filter("full = 1 OR rank <= 4").select("a", "b")
    links = _verified(rows, vertices, first, scratch, "links")
    # Each class of a large group that is still in parts here is compared with all of the group.
    edges = components(links.select(F.col("a").alias("u"), F.col("b").alias("v")), scratch, "classes")
    classes = edges.groupBy("u").agg(F.min("v").alias("v"))

    apart = _tiles_apart(_unpacked(found, GROUPS, ["group", "_node", "band"]), nodes, vertices, classes, scratch)
    more = _verified(rows, vertices, apart, scratch, "more-links")
    scratch.drop("found", "vertices", "groups", "groups-apart", "sets-apart")
    classes = components(edges.union(more.select(F.col("a").alias("u"), F.col("b").alias("v"))), scratch, "all-classes")

    member = nodes.select("_key", "_row", "_size", "_set", "_node").join(classes.select(F.col("u").alias("_set"), F.col("v").alias("_class")), "_set", "left")
    # Documents without shingles are classes of their own.
    member = member.withColumn("_class", F.when(F.col("_size") > 0, F.coalesce("_class", "_set"))).withColumn("_alone", F.when(F.col("_size") == 0, F.col("_node")).otherwise(-1))
    member = member.withColumn("_class", F.coalesce("_class", F.lit(0)))
    least = member.groupBy("_class", "_alone").agg(F.min(F.struct(F.col("_key").isNull().alias("none"), F.col("_key").alias("key"), F.col("_row").alias("row"))).alias("least"))
    return member.join(least, ["_class", "_alone"]).select(
        F.col("_key").alias(key), F.col("_row").alias("row_hash"), F.col("_size").alias("n_shingles"), F.col("least.key").alias("component"),
        (F.col("_key").eqNullSafe(F.col("least.key")) & (F.col("_row") == F.col("least.row"))).alias("representative"),
    )


def row_hash(key, text):
    """Tells rows of one key with different texts apart."""
    return F.xxhash64(key, F.coalesce(text.cast("string"), F.lit("")))


def _verified(rows: DataFrame, vertices: DataFrame, pairs: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Those of the pairs (a, b) that link, by their whole texts; written under ``name``."""
    pairs = scratch.keep(f"{name}-pairs", pairs)
    ends = pairs.select(F.explode(F.array("a", "b")).alias("_set")).distinct()
    wanted = scratch.keep(f"{name}-ends", vertices.select("_set", "_row").join(ends, "_set"))
    texts = scratch.keep(f"{name}-texts", _maybe_in(rows.select("_row", "_text"), wanted).join(wanted, "_row").select("_set", "_text"))
    side = lambda n: texts.select(F.col("_set").alias(n), F.col("_text").alias(f"text_{n}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    links = scratch.keep(name, both.mapInArrow(_linked, "a long, b long").distinct())
    scratch.drop(f"{name}-pairs", f"{name}-ends", f"{name}-texts")
    return links


def marks(wanted: DataFrame, column: str):
    """Broadcast bitmap of ``FILTER_BITS`` in which each number of ``column`` has a bit."""
    bit = F.pmod(column, F.lit(FILTER_BITS))
    words = wanted.select(F.floor(bit / 32).cast("int").alias("word"), F.expr(f"shiftleft(1L, cast(pmod({column}, 32) as int))").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    return wanted.sparkSession.sparkContext.broadcast(bits)


def marked(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether each number's bit is set: true for all that were marked, and for a few others."""
    at = numbers % FILTER_BITS
    return (bits[at // 32] >> (at % 32).astype(np.uint32)) & 1 == 1


def _maybe_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows (_row, _text) whose _row is in ``wanted``, and a few others.

    Most texts have no partner; a bitmap of the wanted rows keeps these out of the shuffle."""
    known = marks(wanted, "_row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(known.value, np.asarray(batch.column(0)))))

    return rows.mapInArrow(run, rows.schema)


def _tiles_apart(groups: DataFrame, nodes: DataFrame, vertices: DataFrame, classes: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs of large groups that are in different classes and may link.

    In each group the largest class needs no look inside, so only documents outside of it are
    compared with all others: tile by tile, where sizes are compatible. What several steps read
    is written, which keeps plans short."""
    named = nodes.select("_node", "_set").join(classes.select(F.col("u").alias("_set"), F.col("v").alias("class")), "_set", "left")
    rows = groups.join(named.withColumn("class", F.coalesce("class", "_set")), "_node").groupBy("group", "_set", "class").agg(F.min("band").alias("band"))
    rows = scratch.keep("groups", rows)
    counts = rows.groupBy("group", "class").agg(F.count("*").alias("count"), F.bit_xor(F.xxhash64("_set", "band")).alias("sets"))
    main = counts.groupBy("group").agg(F.max_by("class", F.struct("count", "class")).alias("main"), F.count("*").alias("classes"), F.sum("count").alias("size"), F.bit_xor("sets").alias("sets"))
    # The shingles of a passage have the same documents; one of them is enough.
    main = main.filter("classes > 1").groupBy("size", "sets").agg(F.min(F.struct("group", "main")).alias("first")).select("first.group", "first.main")
    rows = scratch.keep("groups-apart", rows.join(main, "group"))
    firsts = rows.groupBy("_set").agg(F.sort_array(F.collect_set("group")).alias("groups"))
    # Filled up with a number that no group has.
    firsts = firsts.select("_set", F.slice(F.concat("groups", F.array_repeat(F.lit((1 << 63) - 1), FIRST_GROUPS)), 1, FIRST_GROUPS).alias("groups"))
    rows = scratch.keep("sets-apart", rows.join(firsts, "_set").join(vertices.select("_set", "size", "bits"), "_set"))

    def tiles(rows: DataFrame, name: str) -> DataFrame:
        slots = rows.groupBy("group", "band").agg(F.ceil(F.count("*") / TILE).alias("slots"))
        return (
            rows.join(slots, ["group", "band"]).groupBy("group", "band", F.pmod(F.xxhash64("_set"), F.col("slots")).alias("slot"))
            .agg(F.collect_list(F.struct(F.col("_set").alias("set"), "size", "class", "groups", "bits")).alias(name)).select("group", F.col("band").alias(f"{name}_band"), name)
        )

    both = tiles(rows.filter("class <> main"), "left").join(tiles(rows, "right"), "group").filter("abs(left_band - right_band) <= 4")
    return both.select("group", "left", "right").mapInArrow(_compare_tiles, "a long, b long").distinct()
