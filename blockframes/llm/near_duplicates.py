"""Near-duplicate documents by banded MinHash and Bayesian verification.

A document is the set of its runs of ``words`` consecutive words in lower case
(A-Z); a shorter text is one run. Two documents are linked if the intersection
of their sets is at least ``percent`` hundredths of the union, and linked
documents form groups.

1. Documents with the same set are one node from here on, however many copies
   there are.
2. Every node gets a MinHash signature, cut into bands. Nodes that agree on a
   band share a bucket. The number of bands follows from the chance ``miss`` at
   which a pair right at the threshold may share none.
3. In each bucket all nodes meet one hub. Signatures are compared batch by
   batch; a pair is given up as soon as the posterior probability that it
   reaches the threshold is below ``miss``. Survivors are compared on their
   full sets.
4. Nodes that are now connected need no further comparison. Where a bucket
   still holds several components, the members outside its largest component
   meet all its members, in blocks of bounded size, by the same two tests.

So a large group of copies costs a few comparisons a member, and still no link
that a shared bucket offers is left out. Texts without words, and null texts,
are linked with nothing. Repeated rows and repeated ids are documents like any
other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockframes.operators.graph import connected_components
from blockframes.session import WorkTables

from .text_arrays import SpanHasher, is_space, lower, mix, runs, slices, text_bytes
from .work_tables import probably_in, sorted_groups

#: MinHash values in a band.
BAND_ROWS = 6
#: Signature bytes compared before a pair is judged again.
BATCH = 24
#: A block of a bucket holds about so many nodes and so many set members at most.
BLOCK_NODES, BLOCK_MEMBERS = 2000, 300_000


def bands_for(percent: int, miss: float) -> int:
    """Bands needed so that a pair at the threshold shares none with a chance below ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def least_matches(compared: int, percent: int, miss: float) -> int:
    """The fewest matches among ``compared`` values at which a pair stays a candidate.

    With a uniform prior, the posterior probability of a similarity of at least
    ``t`` after ``m`` matches of ``n`` is that of at most ``m`` successes in
    ``n + 1`` trials of chance ``t``.
    """
    t, total = percent / 100, 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * t ** m * (1 - t) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def shingle_sets(column: pa.Array, words: int, hasher: SpanHasher) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's runs of words, and the texts' offsets in them."""
    data, offsets = text_bytes(column)
    data = lower(data)
    starts, ends, at = runs(~is_space(data), offsets)
    hasher.read(data)
    word, count = hasher.spans(starts, ends), np.diff(at)
    short = (count > 0) & (count < words)
    n = np.where(short, 1, np.maximum(count - words + 1, 0))
    bounds = np.r_[0, np.cumsum(n)]
    first = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - at[:-1], n)
    size = np.repeat(np.where(short, count, words), n)
    run = size.astype(np.uint64)
    for k in range(words):
        inside = k < size
        run[inside] = mix(run[inside] * np.uint64(3) + word[first[inside] + k])
    for a, b in zip(bounds[:-1], bounds[1:]):
        run[a:b].sort()
    new = np.ones(len(run), bool)
    new[1:] = run[1:] != run[:-1]
    new[bounds[:-1][n > 0]] = True
    return run[new], np.r_[0, np.cumsum(new)][bounds]


def signatures(members: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash values for each set, which must not be empty."""
    x = (members >> np.uint64(32)).astype(np.uint32)
    factors = mix(np.arange(1, 2 * size + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, size)
    out = np.empty((len(offsets) - 1, size), np.uint32)
    for k, (a, b) in enumerate(factors.T):
        out[:, k] = np.minimum.reduceat(x * (a | np.uint32(1)) + b, offsets[:-1])
    return out


def _name(doc_id: str, text_key: Column) -> Column:
    """What tells documents apart; the least one heads its group, and null ids come last."""
    return F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("doc_id"), text_key.alias("text_key"))


def _sign(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """Per document: its set's size, two hashes of the set, its band keys and its signature's low bytes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            for a, b in slices(batch["text"]):
                members, offsets = shingle_sets(batch["text"][a:b], words, hasher)
                n = np.diff(offsets)
                some = n > 0
                both = np.zeros((2, b - a), np.uint64)
                keys, low = np.zeros((0, bands), np.uint64), np.zeros((0, bands * BAND_ROWS), np.uint8)
                if some.any():
                    first = np.r_[offsets[:-1][some], offsets[-1]]
                    both[0, some] = np.add.reduceat(members, first[:-1])
                    both[1, some] = np.add.reduceat(mix(members ^ np.uint64(0x5555)), first[:-1])
                    values = signatures(members, first, bands * BAND_ROWS)
                    low = values.astype(np.uint8)
                    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(values), 1))
                    for k in range(BAND_ROWS):
                        keys = mix(keys * np.uint64(5) + values[:, k::BAND_ROWS])
                signed = iter(low)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][a:b], batch["text_key"][a:b], pa.array(n.astype(np.int64)),
                    pa.array(both[0].view(np.int64)), pa.array(both[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array((np.r_[0, np.cumsum(some)] * bands).astype(np.int32)),
                                             pa.array(keys.ravel().view(np.int64))),
                    pa.array([next(signed).tobytes() if x else b"" for x in some], pa.binary()),
                ], ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands", "signature"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sign, f"doc_id {id_type}, text_key long, n_shingles long, set_a long, set_b long, "
              "bands array<long>, signature binary")


def _stages(size: int, percent: int, miss: float) -> list[tuple[int, int, int]]:
    """First value, end and fewest matches so far of each batch of a comparison."""
    return [(k, min(k + BATCH, size), least_matches(min(k + BATCH, size), percent, miss))
            for k in range(0, size, BATCH)]


def _hub_links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int,
               stages: list[tuple[int, int, int]]) -> DataFrame:
    """Test ``node, hub`` pairs and return the true links ``src, dst``, one for each node at most."""

    @F.arrow_udf("int")
    def matches(left: pa.Array, right: pa.Array) -> pa.Array:
        """Matching signature values, or -1 once the pair is given up."""
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (left, right))
        found, alive = np.zeros(len(a), np.int32), np.arange(len(a))
        for first, end, least in stages:
            found[alive] += (a[alive, first:end] == b[alive, first:end]).sum(axis=1, dtype=np.int32)
            lost = found[alive] < least
            found[alive[lost]], alive = -1, alive[~lost]
        return pa.array(found)

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        hasher, out = SpanHasher(), []
        for a, b in zip(left, right):
            x, at = shingle_sets(pa.array([a.as_py(), b.as_py()]), words, hasher)
            both = len(np.intersect1d(x[:at[1]], x[at[1]:], assume_unique=True))
            out.append(100 * both >= percent * (len(x) - both))
        return pa.array(out, pa.bool_())

    signed = nodes.select("node", "signature")
    best = (pairs.join(signed, "node").join(signed.toDF("hub", "hub_signature"), "hub")
            .select("node", "hub", matches("signature", "hub_signature").alias("found")).where("found >= 0")
            .groupBy("node").agg(F.max_by("hub", F.struct("found", "hub")).alias("hub")))
    return (best.join(texts, "node").join(texts.toDF("hub", "hub_text"), "hub")
            .where(linked("text", "hub_text")).select(F.col("node").alias("src"), F.col("hub").alias("dst")))


def _block_links(members: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, percent: int,
                 stages: list[tuple[int, int, int]], work: WorkTables) -> DataFrame:
    """Links between different components of the same bucket, as pairs of components.

    ``members`` has ``bucket, node, component``. Of all true links only as many
    are returned as it takes to connect the components.
    """
    sized = members.join(nodes.select("node", "n_shingles"), "node")
    # In most buckets everything is connected by now: only the others go on.
    parts = sized.groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.bit_xor(F.xxhash64("node")).alias("who"))
    # Similar nodes share several buckets, often with nobody else in them: one bucket of each such set is enough.
    mixed = work.settle(parts.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"),
        F.sum("n").alias("n"), F.sum("size").alias("size"), F.bit_xor("who").alias("who"),
        F.max(F.struct("n", "component", "size")).alias("most")).where("parts > 1")
        .groupBy("who", "n", "size").agg(F.min(F.struct("bucket", "main", "most")).alias("first"))
        .select("n", "size", "first.*")
        .select("bucket", "main",
                F.ceil(F.greatest(F.col("n") / BLOCK_NODES, F.col("size") / BLOCK_MEMBERS)).cast("int").alias("blocks"),
                F.ceil(F.greatest((F.col("n") - F.col("most.n")) / BLOCK_NODES,
                                  (F.col("size") - F.col("most.size")) / BLOCK_MEMBERS)).cast("int").alias("probe_blocks")),
        "mixed-buckets")
    rows = work.settle(members.join(mixed, "bucket"), "mixed-members")

    def dealt(own: str, other: str) -> tuple:
        return (F.pmod(F.xxhash64("node"), own).alias("own"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias("other"))

    columns = ("bucket", "node", "component")
    asked = rows.select(*columns, F.lit(False).alias("probe"), *dealt("blocks", "probe_blocks"))
    probes = (rows.where("component != main").select(*columns, F.lit(True).alias("probe"), *dealt("probe_blocks", "blocks"))
              .select(*columns, "probe", F.col("other").alias("own"), F.col("own").alias("other")))
    grid = (asked.unionByName(probes).withColumn("cell", F.xxhash64("bucket", "own", "other"))
            .join(nodes.select("node", "signature"), "node").join(texts, "node")
            .select("cell", "node", "component", "probe", "signature", "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for group in sorted_groups(batches, "cell"):
            probe, node, component = (group[c].to_numpy() for c in ("probe", "node", "component"))
            signed = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint8).reshape(len(node), -1)
            ask, targets = np.flatnonzero(probe), np.flatnonzero(~probe)
            pairs = []
            for at in range(0, len(ask), 32):
                some = ask[at:at + 32]
                p, t = np.nonzero(component[some][:, None] != component[targets])
                p, t, found = some[p], targets[t], np.zeros(len(p), np.int32)
                for first, end, least in stages:
                    found += (signed[p, first:end] == signed[t, first:end]).sum(axis=1, dtype=np.int32)
                    alive = found >= least
                    p, t, found = p[alive], t[alive], found[alive]
                pairs.append((p, t))
            p, t = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2
            if not len(p):
                continue
            used, place = np.unique(np.r_[p, t], return_inverse=True)
            p, t = place[:len(p)], place[len(p):]
            members, at = shingle_sets(group["text"].take(pa.array(used)), words, hasher)
            _, code = np.unique(members, return_inverse=True)
            size, label, links = np.diff(at), component[used].copy(), []
            has = np.zeros(len(members) + 1, bool)
            for x in np.unique(p):
                own = code[at[x]:at[x + 1]]
                has[own] = True
                for y in t[p == x]:
                    if label[y] != label[x]:
                        both = np.count_nonzero(has[code[at[y]:at[y + 1]]])
                        if 100 * both >= percent * (size[x] + size[y] - both):
                            links.append((component[used[x]], component[used[y]]))
                            label[label == label[y]] = label[x]
                has[own] = False
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(np.array(x, np.int64)) for x in zip(*links)], ["src", "dst"])

    return (grid.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "src long, dst long"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id`` and the group's chosen document for every row.

    ``component_id`` is the smallest ``doc_id`` of the document's group, its
    own if it is linked with nothing. ``text_key`` is ``xxhash64`` of the text;
    ``chosen`` names the document with the smallest ``(doc_id, text_key)`` of the
    group; null ids come last.
    """
    docs, work = docs.select("doc_id", "text"), WorkTables()
    bands = bands_for(percent, miss)
    stages = _stages(bands * BAND_ROWS, percent, miss)
    signed = work.settle(_sign(docs, words, bands), "signatures")
    nodes = work.settle(signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min(_name("doc_id", F.col("text_key"))).alias("chosen"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    hubs = work.settle(buckets.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("node", "bucket").alias("rank"), "node"))["node"].alias("hub"), F.count("*").alias("n"))
        .where("n > 1").select("bucket", "hub"), "shared-buckets")
    members = work.settle(buckets.join(hubs, "bucket"), "bucket-members")
    shared = work.settle(members.select("node").distinct().join(nodes.select("node", "chosen"), "node"), "shared-nodes")
    wanted = probably_in(shared.select(F.xxhash64("chosen.doc_id", "chosen.text_key").alias("key")))
    source = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
              .where(wanted(F.xxhash64("doc_id", "text_key"))).alias("d"))
    texts = work.settle(source.join(shared.alias("s"), F.col("d.doc_id").eqNullSafe(F.col("s.chosen.doc_id"))
                               & (F.col("d.text_key") == F.col("s.chosen.text_key")))
                   .select("node", "text").dropDuplicates(["node"]), "shared-texts")
    pairs = members.where("node != hub").select("node", "hub").distinct()
    links = work.settle(_hub_links(pairs, nodes, texts, words, percent, stages), "hub-links")
    first = work.settle(connected_components(shared, links), "components")
    rest = work.settle(_block_links(members.select("bucket", "node").join(first, "node"), nodes, texts, words, percent, stages, work),
                       "block-links")
    merged = connected_components(first.select(F.col("component").alias("node")), rest)
    groups = (first.join(merged.toDF("component", "group"), "component").select("node", "group"))
    groups = work.settle(nodes.select("node", "set_a", "set_b", "chosen").join(groups, "node", "left")
                    .select("set_a", "set_b", "chosen", F.coalesce("group", "node").alias("group")), "groups")
    least = work.settle(groups.groupBy("group").agg(F.min("chosen").alias("chosen")), "group-heads")
    heads = work.settle(groups.drop("chosen").join(least, "group").select("set_a", "set_b", "chosen"), "set-heads")
    work.drop(signed, heads)
    own = _name("doc_id", F.col("text_key"))
    return (signed.select("doc_id", "text_key", "n_shingles", "set_a", "set_b").join(heads, ["set_a", "set_b"], "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("chosen", own).alias("chosen"))
            .withColumn("component_id", F.col("chosen.doc_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id. All columns stay as they are.

    Every row without words stays, also if it is repeated.
    """
    heads = near_duplicate_groups(docs, words, percent, miss).where("n_shingles > 0").select("chosen").distinct()
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.where(worded).select(F.struct("*").alias("row")).select(
        "row", _name("row.doc_id", F.xxhash64("row.text")).alias("chosen"))
    return rows.join(heads, "chosen").dropDuplicates(["chosen"]).select("row.*").union(docs.where(~worded))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents of a folder that share 85% of their runs of three words."""
    found = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
