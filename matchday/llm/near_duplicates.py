"""Near-duplicate documents: bottom-k sketches from one hash function, confirmed on the full shingle sets.

The sketch of a document is the k smallest hashes of its set of 5-word shingles. Inverted lists of the retained
hashes propose pairs, the sketches estimate their similarity, and exact Jaccard similarity decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.components import connected_components
from matchday.llm.text import pieces, shingle_sets
from matchday.session import bounded_broadcast

#: Retained hashes per document. Sets that are no larger are kept whole, so their similarity is exact.
K = 80
#: Linked documents share 0.75 of the union's sketch, give or take 0.05; a smaller share than this is no link.
LEAST_SHARE = 0.55
#: Similarity in hundredths from which documents are linked.
SIMILARITY = 75
#: Hashes per document that its digest covers, and the bits of the digest. A hash sets the bit that its lowest bits name.
DIGEST_K = 1_000
DIGEST_BITS = 2048


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``whole`` (a hash of the full set), ``sketch``, sorted, and ``digest``."""
    def digest(values: np.ndarray) -> np.ndarray:
        bits = np.zeros(DIGEST_BITS, np.uint8)
        bits[values[:DIGEST_K] % np.uint64(DIGEST_BITS)] = 1
        return np.packbits(bits).view(np.int64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                sets = shingle_sets(part.column("text"))
                whole = [int(np.bitwise_xor.reduce(s * (s | np.uint64(1)), initial=len(s)).astype(np.int64)) for s in sets]
                kept = [s[:K].view(np.int64) for s in sets]
                offsets = np.cumsum([0, *map(len, kept)], dtype=np.int32)
                values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(kept) if kept else np.zeros(0, np.int64)))
                digests = pa.array([digest(s) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.int64()), values, digests], ["doc_id", "n_shingles", "whole", "sketch", "digest"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, whole long, sketch array<long>, digest array<long>")


#: Counts of retained hashes are kept per bucket, so their table has a fixed size.
BUCKETS = 1 << 16
#: Documents of an inverted list that all others of the list are compared with first; shorter lists give all pairs.
LEADERS = 3
#: Documents of an inverted list that one task compares with the others; longer lists are dealt over several tasks.
BLOCK = 2_000
#: Documents that are compared with a block at once, which bounds the memory for their bits.
VISITORS = 32
#: Each cell of a list holds sets of up to so many times the smallest size: a little more than linked sets can differ by.
SIZE_STEP = 1.34
#: Documents or classes that are looked up in every task; if more are needed, the texts or sketches are shuffled.
LOOKED_UP = 4_000_000


def _frequencies(sketched: DataFrame) -> np.ndarray:
    """How many retained hashes fall into each bucket, over all documents."""
    counts = np.zeros(BUCKETS, np.int64)
    for r in sketched.select(F.explode("sketch").alias("x")).groupBy(F.pmod("x", F.lit(BUCKETS)).alias("bucket")).count().collect():
        counts[r["bucket"]] = r["count"]
    return counts


def _postings(sketched: DataFrame, counts: np.ndarray) -> DataFrame:
    """The rarest retained hashes of each document: ``value``, ``part``, ``rank``, ``id``.

    Linked documents share so many hashes that they also share one of these few. A document of common hashes has
    a low rank, so the original of a group of copies comes before its variants. Lists of very common hashes are
    dealt over several parts, numbered from 1; other lists are part 0.
    """
    usual = max(1.0, counts.mean())

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, sketch in zip(batch.column("doc_id").to_pylist(), batch.column("sketch"), strict=True):
                values = sketch.values.to_numpy()
                if not len(values):
                    continue
                often = counts[values % BUCKETS]
                shared = min(-(-len(values) * SIMILARITY // 100), int(np.ceil(LEAST_SHARE * K)))
                kept = np.lexsort((values, often))[:len(values) - shared + 1]
                dealt = 1 + (often[kept] // (64 * usual)).astype(np.int64)
                parts = np.where(dealt > 1, 1 + doc % dealt, 0)
                rank = -int(1000 * np.log(often).mean())
                yield pa.RecordBatch.from_pydict({"value": values[kept], "part": parts.astype(np.int32), "rank": np.full(len(kept), rank, np.int32), "id": np.full(len(kept), doc)})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in post(batches):
            held.append(batch)
            if len(held) == 1000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held = []
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return sketched.select("doc_id", "sketch").mapInArrow(joined, "value long, part int, rank int, id long")


def _pairs_with_leaders(postings: DataFrame) -> DataFrame:
    """``a`` and ``b`` for each document of a list and each of the list's first documents by rank.

    Rows with a ``value`` name, as ``a``, the documents of that list which are yet to be compared with each other:
    all but its first ones, and all documents of a list in several parts.
    """
    keys = ("value", "part")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = {name: np.zeros(0, np.int64) for name in (*keys, "id", "place")}
        for batch in batches:
            now = {name: batch.column(name).to_numpy().astype(np.int64) for name in (*keys, "id")}
            size = len(before["id"])
            both = {name: np.concatenate([before[name], now[name]]) for name in now}
            new = np.ones(len(both["id"]), bool)
            new[1:] = np.any([both[k][1:] != both[k][:-1] for k in keys], axis=0)
            start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            place = np.arange(len(new)) - start
            fresh = np.arange(len(new)) >= size
            found = []
            for leader in range(LEADERS):
                at = np.flatnonzero(fresh & (place > leader))
                found.append(np.stack([both["id"][start[at] + leader], both["id"][at]]))
            a, b = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], ["a", "b", "value"])
            rest = np.flatnonzero(fresh & ((place >= LEADERS) | (both["part"] > 0)))
            yield pa.RecordBatch.from_arrays([pa.array(both["id"][rest]), pa.nulls(len(rest), pa.int64()), pa.array(both["value"][rest])], ["a", "b", "value"])
            tail = start[-1] if len(start) else 0  # the last list may go on: its leaders and one more place stay
            before = {name: both[name][tail:tail + LEADERS + 1] for name in now}

    dealt = postings.repartition(*keys).sortWithinPartitions(*keys, "rank", "id")
    return dealt.mapInArrow(pair, "a long, b long, value long")


def _digests_allow(n_l: np.ndarray, l: np.ndarray, n_r: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Which documents of ``l`` and of ``r`` can be linked, by their sizes and the bits in which their digests differ.

    Linked sets share at least 3/7 of their summed sizes. Each differing bit stands for a hash that only one side
    has, so nothing is lost where the digests cover whole sets; for larger sets four standard deviations are allowed.
    """
    least, most = np.minimum.outer(n_l, n_r), np.maximum.outer(n_l, n_r)
    covered = np.minimum(1, DIGEST_K / most)
    shared = covered * (least + most) * SIMILARITY / (100 + SIMILARITY) - np.where(most > DIGEST_K, 4 * (DIGEST_K * 0.1875) ** 0.5, 0)
    apart = np.bitwise_count(l[:, None, :] ^ r[None, :, :]).sum(axis=2, dtype=np.int32)
    return (least * 100 >= most * SIMILARITY) & (apart <= np.minimum(least, DIGEST_K) + np.minimum(most, DIGEST_K) - 2 * shared + 1e-6)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one cell that can be linked. Rows come by cell, those that stay (``asks`` is 0) before those that visit.

    Only the rows that stay are held, and a cell has a bounded number of them; visitors are compared as they pass.
    """
    names = ("id", "component", "n_shingles")
    columns = lambda part: {n: part.column(n).to_numpy() for n in names} | {"digest": np.stack(part.column("digest").to_numpy(zero_copy_only=False)).view(np.uint64)}
    cell, held = None, []
    for batch in batches:
        keys = np.stack([batch.column(n).to_numpy().astype(np.int64) for n in ("value", "band", "block", "asks")])
        edges = [0, *(np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if start == end:
                continue
            if cell != tuple(keys[:3, start]):
                cell, held = tuple(keys[:3, start]), []
            rows = columns(batch.slice(start, end - start))
            if not keys[3, start]:
                held.append(rows)
                continue
            for r in held:
                for at in range(0, end - start, VISITORS):
                    l = {n: v[at:at + VISITORS] for n, v in rows.items()}
                    ok = _digests_allow(l["n_shingles"], l["digest"], r["n_shingles"], r["digest"])
                    i, j = np.nonzero(ok & (l["component"][:, None] != r["component"]) & (l["id"][:, None] != r["id"]))
                    a, b = l["id"][i], r["id"][j]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _pairs_across_groups(rest: DataFrame, sketched: DataFrame, groups: DataFrame) -> DataFrame:
    """``a`` and ``b`` of one list (``value``, ``id``) that are in different groups so far and have similar digests.

    Documents in the largest group of their list are only compared with those outside it, so a list of copies
    that are linked already costs nothing. A list is split into cells by size, as linked sets differ by a third at most,
    and long lists into blocks besides. Every document stays in one cell; those outside the largest group also visit the
    cells of their own and the neighbouring sizes.
    """
    rows = rest.join(groups, "id", "left").select("value", "id", F.coalesce("component", "id").alias("component"))
    sizes = rows.groupBy("value", "component").count().groupBy("value")
    lists = sizes.agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("size"), F.count("*").alias("groups"))
    mixed_lists = lists.where("groups > 1").select("value", "main", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    band = F.floor(F.log("n_shingles") / F.lit(math.log(SIZE_STEP))).cast("int").alias("band")
    known = sketched.select(F.col("doc_id").alias("id"), "n_shingles", "digest", band)
    rows = rows.join(mixed_lists, "value").join(known, "id")
    data = ["id", "component", "n_shingles", "digest"]
    stay = rows.select("value", "band", F.pmod("id", "blocks").alias("block"), F.lit(0).alias("asks"), *data)
    visitors = rows.where("component != main").withColumn("near", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)])))
    visit = visitors.select("value", F.col("near").alias("band"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("asks"), *data)
    cells = stay.unionByName(visit).repartition("value", "band", "block").sortWithinPartitions("value", "band", "block", "asks")
    return cells.mapInArrow(_compared, "a long, b long").distinct()


def _similar_sketches(pairs: DataFrame, sketched: DataFrame) -> DataFrame:
    """Pairs whose sketches allow a link: ``a``, ``b`` and ``sure``, true where both sketches are whole sets."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, sure = [], []
            sizes = zip(batch.column("n_a").to_pylist(), batch.column("n_b").to_pylist(), strict=True)
            for i, (n_a, n_b) in enumerate(sizes):
                a, b = (batch.column(c)[i].values.to_numpy().view(np.uint64) for c in ("sketch_a", "sketch_b"))
                exact = n_a <= K and n_b <= K
                both = np.sort(np.concatenate([a, b]))
                twice = both[1:] == both[:-1]
                if exact:
                    ok = 100 * twice.sum() >= SIMILARITY * (len(both) - twice.sum())
                else:
                    new = np.concatenate([[True], ~twice])
                    size = min(K, int(new.sum()))
                    last = both[new][size - 1]
                    ok = (twice & (both[1:] <= last)).sum() >= LEAST_SHARE * size
                if ok:
                    keep.append(i)
                    sure.append(exact)
            yield pa.RecordBatch.from_arrays([batch.column("a").take(pa.array(keep, pa.int64())), batch.column("b").take(pa.array(keep, pa.int64())), pa.array(sure, pa.bool_())], ["a", "b", "sure"])

    side = lambda x: sketched.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
    near = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * SIMILARITY
    return pairs.join(side("a"), "a").join(side("b"), "b").where(near).mapInArrow(estimate, "a long, b long, sure boolean")


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text_a"):
                ok = []
                for x, y in zip(shingle_sets(part.column("text_a")), shingle_sets(part.column("text_b")), strict=True):
                    both = np.sort(np.concatenate([x, y]))
                    shared = int((both[1:] == both[:-1]).sum())
                    ok.append(100 * shared >= SIMILARITY * (len(both) - shared))
                yield part.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(bounded_broadcast(needed, LOOKED_UP), "doc_id", "left_semi")
    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _links(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose documents are similar enough, by their sketches first and then by their full sets."""
    similar = _similar_sketches(pairs, nodes).checkpoint()
    return similar.where("sure").select("a", "b").unionByName(_confirmed(similar.where("not sure"), docs))


def _first_of_each_set(every: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sketches of the first document of each class, and links ``a``, ``b`` for ids that stand for several texts.

    Only classes with copies are looked up, so the sketches stay where they are. Where a copy's id is also the first
    of another class, a link joins both classes.
    """
    repeated = bounded_broadcast(classes.where("times > 1").select("whole", "n_shingles", "first"), LOOKED_UP)
    marked = every.where("n_shingles > 0 and doc_id is not null").join(repeated, ["whole", "n_shingles"], "left")
    copies = marked.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    bridges = copies.join(classes.select(F.col("first").alias("a")), "a", "left_semi")
    return marked.where("first is null or doc_id = first").select(every.columns), bridges


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row with a ``doc_id`` and ``text``.

    Documents are linked where 100 times the shared shingles are at least 75 times those of either. A component is
    named after its smallest id, and that document is kept. Documents without words, null and empty ones are
    linked with nothing; shorter ones than five words only with equal sequences. Documents with equal sets are
    one node of the graph, so copies cost one row each. Other columns of the input are ignored.
    """
    every = sketches(docs).checkpoint()
    classes = every.where("n_shingles > 0").groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("times"))
    nodes, bridges = _first_of_each_set(every, classes)
    nodes = nodes.checkpoint()
    compared = _pairs_with_leaders(_postings(nodes, _frequencies(nodes))).checkpoint()
    links = _links(compared.where("value is null and a != b").select("a", "b").distinct(), nodes, docs)
    groups = connected_components(links.unionByName(bridges))
    rest = compared.where("value is not null").select("value", F.col("a").alias("id"))
    pairs = _pairs_across_groups(rest, nodes, groups).checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    further = _links(pairs, nodes.join(bounded_broadcast(needed, LOOKED_UP), "doc_id", "left_semi"), docs)
    groups = connected_components(further.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    grouped = classes.join(groups.select(F.col("id").alias("first"), "component"), "first", "left")
    named = grouped.select("whole", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    out = every.select("doc_id", "whole", "n_shingles").join(named, ["whole", "n_shingles"], "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
