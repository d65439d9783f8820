"""Near-duplicate documents by SuperMinHash signatures.

Every shingle ranks the slots of the signature in an order of its own, and a slot takes
the shingle that ranks it first. Different slots thus tend to pick different shingles,
which makes signatures less noisy than with independent hashes. Shingles are asked for
their next rank only while a slot is still empty; for most texts one or two ranks do.

Documents that agree in a band of slots are candidates. A bucket of many near copies is
not compared pair by pair: its most central member is compared with the others, and links
are joined to components. Where members of a bucket stay apart, two of them can still be
similar. What they share beyond the centre then decides who else is compared with whom,
see ``divided``; most members are ruled out by numbers alone.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.storage import run_folder, staged
from airstar.sources.tables import read_table

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
# With 5 slots a band, 25 bands miss one pair in 20,000 at a similarity of 0.8.
BANDS, ROWS = 25, 5
SMALL = 50  # members outside a bucket's main component that are compared with all others there
PASSES = 2  # over the shingles shared beyond a centre; each rules out more members
PAIRS_AT_ONCE = 500
FEW_IDS = 2_000_000  # 16 MB
SLOTS = 127  # a prime, so that any step visits every slot
_BOUNDS = np.array([-(-(k << 64) // SLOTS) for k in range(SLOTS)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run."""
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    last = len(words) - size + 1
    runs = hashed[:last]
    for k in range(1, size):
        runs = runs * _ODD + hashed[k:last + k]
    return np.unique(_mix(_mix(runs)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The shingle that each slot picks, from sorted, evenly spread, non-empty hashes."""
    # The top of a hash names the first slot and the rest orders the shingles there, so
    # in sorted order the first hash of every slot's range is its pick.
    first = np.searchsorted(shingles, _BOUNDS)
    ends = np.append(first[1:], len(shingles))
    empty = first == ends
    picks = shingles[np.minimum(first, len(shingles) - 1)]
    if empty.any():
        slots = np.repeat(np.arange(SLOTS), ends - first)
        steps = (_mix(shingles ^ _ODD) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
        rank = 0
        while empty.any():
            rank += 1
            at = (slots + rank * steps) % SLOTS
            here = np.flatnonzero(empty[at])
            if len(here):
                order = np.lexsort((_mix(shingles[here] + np.uint64(rank)), at[here]))
                at, here = at[here][order], here[order]
                new = np.append(True, at[1:] != at[:-1])
                picks[at[new]] = shingles[here[new]]
                empty[at[new]] = False
    return picks


def band_hashes(picks: np.ndarray) -> np.ndarray:
    rows = picks[:BANDS * ROWS].reshape(BANDS, ROWS)
    out = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        out = _mix(out * _ODD + rows[:, k])
    return out.view(np.int64)


def sketches(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Per document the number of its shingles, a digest of their set, and its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands = [], [], []
            for text in batch.column(1):
                shingles = shingle_hashes(words_of(text.as_py()), shingle)
                counts.append(len(shingles))
                digests.append(xxhash.xxh3_128_hexdigest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_hashes(signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest string, bands array<long>")


def overlap(x: np.ndarray, y: np.ndarray, percent: int) -> tuple[int, int, int, bool, np.ndarray]:
    """Both sizes, what two sorted sets share, if that makes them similar, and what ``y`` lacks."""
    extra = np.setdiff1d(x, y, assume_unique=True)
    both = len(x) - len(extra)
    return len(x), len(y), both, 100 * both >= percent * (len(x) + len(y) - both), extra.view(np.int64)


def texts_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``id, text`` of the documents in ``nodes``; a short list of ids goes to the texts, not they to it."""
    if nodes.count() <= FEW_IDS:
        nodes = F.broadcast(nodes)
    return (docs.selectExpr("cast(doc_id as long) id", "text").where("text is not null")
            .join(nodes.toDF("id"), "id", "left_semi"))


def compared(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Compare the full sets of shingles of the pairs ``node, centre``.

    Adds the sizes of both sets and of what they share, whether they are ``similar``, and
    hashes of the shingles that the centre lacks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = functools.lru_cache(16)(lambda text: shingle_hashes(words_of(text), shingle))
        types = [pa.int64()] * 3 + [pa.bool_(), pa.list_(pa.int64())]
        for batch in batches:
            for start in range(0, batch.num_rows, PAIRS_AT_ONCE):
                part = batch.slice(start, PAIRS_AT_ONCE)
                rows = [overlap(hashes(x.as_py()), hashes(y.as_py()), percent)
                        for x, y in zip(part.column(2), part.column(3))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *map(pa.array, zip(*rows), types)],
                    ["node", "centre", "n", "n_centre", "both", "similar", "extra"])

    with_texts = (pairs.join(texts.toDF("node", "text"), "node")
                  .join(texts.toDF("centre", "text_centre"), "centre")
                  .select("node", "centre", "text", "text_centre"))
    return with_texts.mapInArrow(run, "node long, centre long, n long, n_centre long, both long, "
                                      "similar boolean, extra array<long>")


def components(links: DataFrame, folder: str) -> DataFrame:
    """Union-find by tables: ``id`` and ``component``, the smallest id it reaches.

    Two steps alternate until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest node that it knows. Trees become stars
    after a few rounds, each of which moves every link a fixed number of times.
    """

    def relinked(edges: DataFrame, larger: bool) -> DataFrame:
        # Edges point from the larger to the smaller id.
        turned = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
            if larger else edges
        least = turned.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        joined = turned.join(least, "a")
        moved = joined.where("b > a" if larger else "b != least").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.where("a != least").select("a", F.col("least").alias("b"))
        return moved.unionAll(own).where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), f"{folder}/round-0")
    before, after, turn = None, state(edges), 0
    while after != before:
        turn += 1
        edges = staged(relinked(relinked(edges, True), False), f"{folder}/round-{turn}")
        before, after = after, state(edges)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def centred(members: DataFrame, weights: DataFrame) -> DataFrame:
    """Pairs ``node, centre`` of the members of every bucket and its heaviest one.

    A centre is heavier than all that it is compared with. Whatever bucket these get
    into later thus has a lighter centre, so no comparison comes round again.
    """
    weighted = members.join(weights, "node")
    centres = weighted.groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("centre"))
    return members.join(centres, "bucket").where("node != centre").select("node", "centre").distinct()


def countable(members: DataFrame) -> DataFrame:
    """Buckets by ``centre, run`` with members that are apart: their number, main component
    and smallest set, and how many members are outside the main component."""
    parts = members.groupBy("centre", "run", "component").agg(
        F.count(F.lit(1)).alias("part"), F.min("n").alias("least"))
    return (parts.groupBy("centre", "run")
            .agg(F.sum("part").alias("size"), F.max("part").alias("most"), F.min("least").alias("least"),
                 F.max(F.struct("part", "component"))["component"].alias("main"))
            .select("centre", "run", "size", "least", "main", (F.col("size") - F.col("most")).alias("outside"))
            .where("outside > 0"))


def divided(placed: DataFrame, percent: int, folder: str) -> DataFrame:
    """Smaller buckets for the members that their centre leaves apart.

    Two similar texts share a fixed part of their sizes. Of that, the centre can hold no
    more than it shares with either of them; the rest are shingles that the centre lacks.
    So a text stays in play only while enough of these are shared with others, which rules
    out nearly all copies with changes of their own. Those that stay meet in the shingles
    that fewest have: as many as they must share, less one, can be left out.

    Where the centre's share suffices, neither text needs to have anything else. That takes
    a text smaller than the centre, and each such pair is a bucket of its own.
    """
    apart = placed.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.min("n").alias("least")).where("low < high")
    placed = placed.join(apart.select("centre", "least"), "centre")
    whole = F.lit(100 + percent)
    members = placed.select("centre", "node", "component", "n", "both", F.explode("extra").alias("run"))
    for turn in range(PASSES):
        shared = members.join(countable(members), ["centre", "run"])
        smallest = F.greatest(F.min("least"), F.max("both"))
        need = F.ceil(percent * (F.max("n") + smallest) / whole) - F.max("both")
        enough = (shared.groupBy("centre", "node").agg(F.count(F.lit(1)).alias("runs"), need.alias("need"))
                  .where("runs >= need"))
        counted = staged(shared.join(enough, ["centre", "node"]), f"{folder}/{turn}")
        members = counted.select("centre", "node", "component", "n", "both", "run")
    rarest = F.array_sort(F.collect_list(F.struct("size", "run")))
    kept = F.slice("runs", 1, F.size("runs") - F.greatest(F.col("need"), F.lit(1)).cast("int") + 1)
    members = (counted.groupBy("centre", "node", "component", "n").agg(rarest.alias("runs"), F.max("need").alias("need"))
               .select("centre", "node", "component", "n", F.explode(kept["run"]).alias("run")))
    by_shingle = members.join(countable(members), ["centre", "run"]).select(
        F.xxhash64("centre", "run").alias("bucket"), "node", "component", "main", "outside")

    # The largest set that can be similar to a text over what the centre holds of it.
    reach = F.floor(F.col("both") * whole / percent) - F.col("n")
    o = placed.where(~F.col("similar") & (reach >= F.col("least"))).withColumn("reach", reach)
    reached = o.groupBy("centre").agg(F.max("reach").alias("reached"))
    m = placed.join(reached, "centre").where("n < n_centre and n <= reached")
    by_size = o.alias("o").join(m.alias("m"), (F.col("o.centre") == F.col("m.centre"))
                                & (F.col("o.component") != F.col("m.component"))
                                & (F.least("o.both", "m.both") * whole >= (F.col("o.n") + F.col("m.n")) * percent))
    side = [F.struct(f"{x}.node", f"{x}.component") for x in "om"]
    pairs = by_size.select(F.xxhash64("o.node", "m.node").alias("bucket"), F.col("m.component").alias("main"),
                           F.explode(F.array(*side)).alias("x"))
    return by_shingle.unionAll(pairs.select("bucket", "x.node", "x.component", "main", F.lit(1).alias("outside")))


def near_duplicates(docs: DataFrame, folder: str, shingle: int = SHINGLE_WORDS,
                    percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group ``doc_id, text`` whose shingle sets have a similarity of ``percent`` or more.

    ``component_id`` is the smallest id that a document reaches over links, and
    ``kept`` marks the document with that id. Null and blank texts have no shingles and
    are linked with nothing. Rows that share an id are one document with several texts.
    Rows without an id are kept, with no component. Other columns are ignored.
    ``folder`` takes the sketches and the rounds of grouping.
    """
    sketched = staged(sketches(docs, shingle), f"{folder}/sketches")
    # Equal sets are one node from here on, however many copies there are.
    nodes = staged(sketched.where("digest is not null and doc_id is not null").groupBy("digest")
                   .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), f"{folder}/nodes")
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = staged(banded.join(shared, "bucket"), f"{folder}/members")
    # A copy with few changes shares many large buckets, so the sum finds the centre.
    weights = staged(members.groupBy("node").agg(F.sum("size").alias("weight")), f"{folder}/weights")
    texts = staged(texts_of(docs, weights.select("node")), f"{folder}/texts")
    pairs = stars = staged(centred(members, weights), f"{folder}/pairs-0")
    groups, turn = None, 0
    while groups is None or not pairs.isEmpty():
        found = staged(compared(pairs, texts, shingle, percent), f"{folder}/compared-{turn}")
        links = found.where("similar").select(F.col("node").alias("a"), F.col("centre").alias("b"))
        if groups is not None:
            links = links.unionAll(groups.toDF("a", "b"))
        groups = components(links, f"{folder}/groups-{turn}")
        placed = found.join(stars, ["node", "centre"], "left_semi").join(
            groups.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
        turn += 1
        smaller = staged(divided(placed, percent, f"{folder}/divided-{turn}"), f"{folder}/members-{turn}")
        stars = staged(centred(smaller.where(F.col("outside") > SMALL), weights), f"{folder}/stars-{turn}")
        small = smaller.where(F.col("outside") <= SMALL)
        outside = small.where("component != main")
        # Two members outside the main component meet once, in the order of their components.
        direct = outside.alias("a").join(small.alias("b"), (F.col("a.bucket") == F.col("b.bucket")) & (
            (F.col("b.component") == F.col("b.main")) | (F.col("a.component") < F.col("b.component"))))
        pairs = staged(direct.select("a.node", F.col("b.node").alias("centre")).unionAll(stars).distinct(),
                       f"{folder}/pairs-{turn}")

    classes = nodes.select("digest", "node").join(
        groups.withColumnRenamed("id", "node"), "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketched.join(classes, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents with a similarity of 0.8 or more on four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), run_folder(spark, "near-duplicates"))
