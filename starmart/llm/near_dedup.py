"""Near-duplicate documents by a MinHash LSH forest.

A document is its set of five-word shingles, and its signature the smallest
shingle under each of many hash functions. A tree of the forest is all
signatures sorted from a starting place of its own. Similar documents share
long prefixes there and come to lie side by side, so each one's likeliest link
is among its neighbours of longest common prefix.

Neighbours are only where the search begins. Documents that share a root of a
tree form a region, and in every region all pairs that confirmed links do not
join yet are compared, however large it is. Links are confirmed on the full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.chunks import ChunkIndex, Growing, slices
from starmart.llm.components import connected_components
from starmart.llm.storage import free_shuffle_files, stored

SHINGLE = 5
TREES, ROOT = 24, 3  # each tree starts at another ROOT hashes of the signature
HASHES = TREES * ROOT
NEIGHBOURS = 32
LIKELY = 0.6  # signature agreement of neighbours that are checked before all others
SKETCH = 2048  # bits
BLOCK = 512  # documents of a region that one task compares with as many others
FACTORS = np.random.default_rng(7).integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Distinct shingle hashes of texts.

    Hashing a word costs no more than looking it up, so words are forgotten
    after each batch: a vocabulary may be far larger than a task's memory.
    """

    def __init__(self) -> None:
        self._hashes = Growing(np.uint64)
        self._words = ChunkIndex(lambda new: self._hashes.extend(np.array([xxhash.xxh3_64_intdigest(w) for w in new], np.uint64)), self._hashes.clear, most=0)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Sorted distinct hashes of each text's shingles; A-Z in lower case."""
        numbers, offsets = self._words.numbers(pc.ascii_lower(texts))
        words = self._hashes.values[numbers]
        n = max(0, len(words) - SHINGLE + 1)
        shingles = np.zeros(n, np.uint64)
        for k in range(SHINGLE):
            shingles = (shingles ^ (shingles >> np.uint64(31))) * MIX + words[k : k + n]
        shingles ^= shingles >> np.uint64(32)
        out = []
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if end - begin >= SHINGLE:
                out.append(np.unique(shingles[begin : end - SHINGLE + 1]))
            elif end > begin:  # fewer words than a shingle has: the whole text is one
                out.append(np.array([xxhash.xxh3_64_intdigest(words[begin:end].tobytes())], np.uint64))
            else:
                out.append(np.zeros(0, np.uint64))
        return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signature of each non-empty set, 16 bits for each hash function."""
    flat = (np.concatenate(sets) >> np.uint64(16)).astype(np.uint32)
    begins = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), HASHES), np.uint16)
    for k, factor in enumerate(FACTORS):
        least = np.minimum.reduceat(flat * factor, begins)
        out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return out


def sketches(sets: list[np.ndarray]) -> list[bytes]:
    """For each set, whether an odd number of its hashes falls on each of ``SKETCH`` bits."""
    return [np.packbits(np.bincount((s % np.uint64(SKETCH)).astype(np.int64), minlength=SKETCH) & 1).tobytes() for s in sets]


def spare(bits_a: np.ndarray, bits_b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """How far each pair of sets may be from reaching the similarity; below 0 it can't.

    Two sketches differ in no more bits than the sets have hashes that are not
    in both, so no pair that reaches the similarity gets a number below 0.
    """
    apart = np.maximum(np.bitwise_count(bits_a ^ bits_b).sum(axis=1, dtype=np.int64), np.abs(size_a - size_b))
    return (100 - percent) * (size_a + size_b) - (100 + percent) * apart


def _words(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, SKETCH // 64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        for part in slices(batch):
            sets = shingler.sets(part.column("text"))
            full = [k for k, s in enumerate(sets) if len(s)]
            data: list[bytes | None] = [None] * len(sets)
            digest: list[bytes | None] = [None] * len(sets)
            sketch = pa.array(sketches(sets), pa.binary())
            for k, row in zip(full, signatures([sets[k] for k in full]) if full else []):
                data[k], digest[k] = row.byteswap().tobytes(), xxhash.xxh3_128_digest(sets[k].tobytes())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, pa.array(digest, pa.binary()), pa.array(data, pa.binary()), sketch], names=["doc_id", "n_shingles", "digest", "signature", "sketch"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's surest neighbour among rows sorted by tree and signature."""
    tail: tuple | None = None
    for batch in batches:
        trees = batch.column("tree").to_numpy()
        ids = batch.column("doc_id").to_numpy()
        rows = np.frombuffer(b"".join(batch.column("path").to_pylist()), np.uint16).reshape(-1, HASHES)
        fresh = 0
        if tail is not None:
            fresh = len(tail[0])
            trees, ids, rows = np.concatenate([tail[0], trees]), np.concatenate([tail[1], ids]), np.vstack([tail[2], rows])
        surest, mate = np.zeros(len(ids)), np.arange(len(ids))
        near = np.arange(fresh, len(ids))
        for back in range(1, NEIGHBOURS + 1):
            near = near[near >= back]
            near = near[(trees[near] == trees[near - back]) & (rows[near, :ROOT] == rows[near - back, :ROOT]).all(axis=1)]
            if not len(near):
                break
            alike = (rows[near] == rows[near - back]).mean(axis=1)
            for end, other in ((near, near - back), (near - back, near)):
                better = alike > surest[end]
                surest[end[better]], mate[end[better]] = alike[better], other[better]
        a = np.flatnonzero(surest >= LIKELY)
        b = mate[a]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b])), pa.array(surest[a].astype(np.float32))], names=["a", "b", "alike"])
        tail = trees[-NEIGHBOURS:].copy(), ids[-NEIGHBOURS:].copy(), rows[-NEIGHBOURS:].copy()


def shared_regions(signed: DataFrame) -> DataFrame:
    """root, tree, doc_id for each root of a tree that several documents share."""
    twice = F.concat("signature", "signature")
    trees = F.sequence(F.lit(0), F.lit(TREES - 1))
    roots = signed.select("doc_id", F.posexplode(F.transform(trees, lambda t: F.xxhash64(t, F.substring(twice, t * 2 * ROOT + 1, F.lit(2 * ROOT))))).alias("tree", "root"))
    shared = roots.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("root")
    return roots.join(shared, "root").select("root", "tree", "doc_id")


def surest_neighbours(signed: DataFrame, regions: DataFrame) -> DataFrame:
    """Pairs (a, b): each document with the neighbour in any tree that is most like it."""
    used = regions.groupBy("doc_id").agg(F.collect_set("tree").alias("trees"))
    paths = signed.join(used, "doc_id").select("doc_id", F.concat("signature", "signature").alias("twice"), F.explode("trees").alias("tree"))
    paths = paths.select("tree", F.substring("twice", F.col("tree") * 2 * ROOT + 1, F.lit(2 * HASHES)).alias("path"), "doc_id")
    order = ["tree", "path", "doc_id"]
    pairs = paths.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, "a long, b long, alike float")
    ends = pairs.where("a <> b").select("a", "b", "alike", F.explode(F.array("a", "b")).alias("end"))
    return ends.groupBy("end").agg(F.max(F.struct("alike", -F.col("a"), -F.col("b"), "a", "b")).alias("p")).select("p.a", "p.b").distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            for part in slices(batch, "text_a"):
                left, right = shingler.sets(part.column("text_a")), shingler.sets(part.column("text_b"))
                common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)]
                good = [100 * c >= percent * (len(x) + len(y) - c) for c, x, y in zip(common, left, right)]
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    with_a = pairs.select("a", "b").hint("merge").join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.hint("merge").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def hub_pairs(placed: DataFrame, links: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Pairs of each region's document of most links with those it isn't joined to yet.

    One original with many copies that are less like each other is found here,
    with as many pairs as there are copies.
    """

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [_words(batch.column(f"sketch_{end}")) for end in "ab"]
            sizes = [batch.column(f"size_{end}").to_numpy() for end in "ab"]
            yield batch.select(["a", "b"]).filter(pa.array(spare(*bits, *sizes, percent) >= 0))

    degrees = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("degree"))
    ranked = placed.join(degrees, "doc_id", "left").select("root", F.struct(F.coalesce("degree", F.lit(0)).alias("degree"), "doc_id", "component").alias("hub"))
    pairs = placed.join(ranked.groupBy("root").agg(F.max("hub").alias("hub")), "root").where("component <> hub.component")
    pairs = pairs.select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(sketched.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"size_{end}"), F.col("sketch").alias(f"sketch_{end}")), end)
    return pairs.mapInArrow(possible, "a long, b long")


def cells_of_regions(placed: DataFrame) -> DataFrame:
    """root, low, high, part, doc_id, component: regions cut into cells that tasks compare.

    Two documents of different components meet in one cell: that of their parts,
    or of the part they share (low = high). In a large region the largest
    component has parts of its own, below 0, that meet only those of the other
    documents: copies that are joined already cost one row each, not one per block.
    """
    sizes = placed.groupBy("root", "component").agg(F.count(F.lit(1)).alias("n"))
    # Of two documents in a region, one is its hub: they have been compared.
    regions = sizes.groupBy("root").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("most")).where("n > 2 and most.n < n")
    large = F.col("n") > BLOCK
    main, joined = F.when(large, F.col("most.component")), F.when(large, F.col("most.n")).otherwise(0)
    regions = regions.select("root", main.alias("main"), F.ceil(joined / BLOCK).alias("main_parts"), F.ceil((F.col("n") - joined) / BLOCK).alias("parts"))
    hashed, in_main = F.xxhash64("doc_id"), F.col("component").eqNullSafe(F.col("main"))
    rows = placed.join(regions, "root").withColumn("part", F.when(in_main, -1 - F.pmod(hashed, "main_parts")).otherwise(F.pmod(hashed, "parts")))
    first = F.when(in_main, F.lit(0)).otherwise(-F.col("main_parts"))
    rows = rows.withColumn("other", F.explode(F.sequence(first, F.col("parts") - 1)))
    return rows.select("root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "doc_id", "component")


def open_pairs(placed: DataFrame, sketched: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs within a region that may be links between two components.

    All of them, or for each two components the pair that is most alike.
    """

    def compare(root, low, high, part, ids, component, size, bits) -> pa.RecordBatch:
        cell = np.cumsum(np.concatenate([[0], (root[1:] != root[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])]))
        found = [np.zeros((5, 0), np.int64)]
        near, back = np.arange(len(ids)), 0
        while len(near):
            back += 1
            near = near[near >= back]
            near = near[cell[near] == cell[near - back]]
            a = near[(component[near] != component[near - back]) & ((part[near] != part[near - back]) | (low[near] == high[near]))]
            b = a - back
            left = spare(bits[a], bits[b], size[a], size[b], percent)
            a, b, left = a[left >= 0], b[left >= 0], left[left >= 0]
            found.append(np.stack([f(x[a], x[b]) for x in (component, ids) for f in (np.minimum, np.maximum)] + [left]))
        pairs = np.concatenate(found, axis=1)
        if not every:
            pairs = pairs[:, np.lexsort((-pairs[4], pairs[1], pairs[0]))]
            pairs = pairs[:, np.concatenate([[True], (pairs[:2, 1:] != pairs[:2, :-1]).any(axis=0)])[: pairs.shape[1]]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], names=["low", "high", "a", "b", "spare"])

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch.column(k).to_numpy() for k in range(7)] + [_words(batch.column("sketch"))]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            last = np.logical_and.reduce([x == x[-1:] for x in rows[:3]])  # the last cell may go on in the next batch
            yield compare(*(x[~last] for x in rows))
            held = [x[last] for x in rows]
        if held is not None:
            yield compare(*held)

    key = ["root", "low", "high"]
    rows = cells_of_regions(placed).join(sketched, "doc_id")
    rows = rows.select(*key, "part", "doc_id", "component", "n_shingles", "sketch")
    pairs = rows.repartition(*key).sortWithinPartitions(*key).mapInArrow(cells, "low long, high long, a long, b long, spare long")
    if every:
        return pairs.select("a", "b").distinct()
    return pairs.groupBy("low", "high").agg(F.max(F.struct("spare", "a", "b")).alias("p")).select("p.a", "p.b")


def _confirmed_links(signed: DataFrame, regions: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Confirmed pairs that join the same documents as all links within regions would.

    Each document's surest neighbour comes first, then each region's hub, then
    the likeliest pair between any two components, then every pair that still
    lies between two. Only pairs whose ends confirmed links join are left out.
    """
    sketched = signed.select("doc_id", "n_shingles", "sketch")
    tried = stored(surest_neighbours(signed, regions), "tried")
    links = stored(confirmed(tried, texts, percent), "confirmed")
    for step in ("hubs", "likeliest", "every"):
        free_shuffle_files(signed.sparkSession)
        groups = connected_components(links).withColumnRenamed("node", "doc_id")
        placed = regions.join(groups, "doc_id", "left").select("root", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        found = hub_pairs(placed, links, sketched, percent) if step == "hubs" else open_pairs(placed, sketched, percent, step == "every")
        rest = stored(found.join(tried, ["a", "b"], "left_anti") if step != "likeliest" else found, "tried")
        if step == "likeliest" and rest.isEmpty():
            break
        links = links.unionAll(stored(confirmed(rest, texts, percent), "confirmed"))
        tried = tried.unionAll(rest)
    return links


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % alike.

    ``docs`` needs doc_id and text; other columns are ignored. Returns one
    row per row of ``docs``: doc_id, n_shingles, component_id (smallest doc_id
    that links lead to, its own included) and kept (whether it is that one).
    A text with fewer than five words is one shingle; a null or blank text has
    none and is linked with nothing. Rows without a doc_id are kept and take
    no part. Rows that repeat a doc_id should have the same text: the doc_id
    is one document, and its rows are marked alike.

    Documents with equal sets are represented by one of them.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = stored(docs.mapInArrow(_sign, "doc_id long, n_shingles long, digest binary, signature binary, sketch binary"), "signatures")
    present = signed.where("doc_id is not null and digest is not null")
    leaders = stored(present.groupBy("digest").agg(F.min(F.struct("doc_id", "signature", "n_shingles", "sketch")).alias("first")).select("digest", "first.*"), "leaders")
    regions = stored(shared_regions(leaders), "regions")
    # Sort-merge joins at any size: texts are too large to broadcast.
    involved = regions.select("doc_id").distinct()
    texts = stored(docs.hint("merge").join(involved, "doc_id", "left_semi"), "texts")
    groups = connected_components(_confirmed_links(leaders, regions, texts, percent))

    members = leaders.select("digest", F.col("doc_id").alias("leader")).join(groups.withColumnRenamed("node", "leader"), "leader", "left")
    members = members.select("digest", F.coalesce("component", "leader").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "digest").join(members, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id").cast("long")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, with all their columns, less all but one document of each group."""
    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
