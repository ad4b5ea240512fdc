"""Near-duplicate documents by an exact join on the Jaccard similarity of word shingles.

Sort the shingles of all documents in one order. Two sets that are similar
enough must share a shingle among the first few of each, its prefix. This holds
for every order, so a pair has to pass under three of them before its whole sets
are compared. All orders put common shingles last: what many documents quote
then brings no pairs together unless it is most of their text. Of two sets, the
smaller one must share a shingle in an even shorter part of its prefix, so texts
made from one template don't meet if they differ just enough.

Equal sets count as one document. Groups of near copies are not compared pair by
pair: everyone with a shingle in its prefix is compared with one document that
has it, and then only documents that are still in different groups are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.components import components
from tierflow.llm.tables import documents, prepare_workers, scratch, stored
from tierflow.llm.words import mix, shingle_set

WIDTH = 5
PERCENT = 80
_SLOTS = 1 << 22
_AT_ONCE = 1 << 20


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set; then how often shingles recur nearby, by slot."""

    def recurring(sets: list[np.ndarray]) -> pa.RecordBatch:
        found = np.sort(np.concatenate(sets)) if sets else np.zeros(0, dtype=np.uint64)
        again = found[1:][found[1:] == found[:-1]]
        slots, counts = np.unique(again % np.uint64(_SLOTS), return_counts=True)
        empty = [pa.nulls(len(slots), kind) for kind in (id_kind, pa.int64(), pa.binary())]
        return pa.RecordBatch.from_arrays([*empty, pa.array(slots.astype(np.int32)), pa.array(counts)], names)

    names, id_kind = ["doc_id", "n_shingles", "digest", "slot", "n"], pa.int64()
    sets: list[np.ndarray] = []
    size = 0
    for batch in batches:
        id_kind = batch.schema.field("doc_id").type
        sizes, digests = [], []
        for text in batch.column("text").to_pylist():
            found = shingle_set((text or "").encode(), width)
            sizes.append(len(found))
            digests.append(hashlib.blake2b(found, digest_size=16).digest() if len(found) else None)
            sets.append(found)
            size += len(found)
            if size > _AT_ONCE:
                yield recurring(sets)
                sets, size = [], 0
        n = len(sizes)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64())], names)
    yield recurring(sets)


def _commonness(counts: DataFrame) -> np.ndarray:
    """For each slot of shingle hashes, how common its shingles are on a logarithmic scale.

    The table has a fixed size. Any values give right results; good ones keep
    common shingles out of the prefixes.
    """
    common = counts.where("slot is not null").groupBy("slot").agg(F.sum("n").alias("n"))
    found = common.select("slot", (F.log2("n") + 1).cast("int").alias("level")).toArrow()
    levels = np.zeros(_SLOTS, dtype=np.uint8)
    levels[found["slot"].to_numpy()] = found["level"].to_numpy()
    return levels


def _prefix(found: np.ndarray, percent: int, levels: np.ndarray, order: int) -> np.ndarray:
    """The first shingles of a set in one of the orders: those with the lowest commonness, then by hash."""
    n = len(found) - -(-percent * len(found) // 100) + 1 if len(found) else 0
    level = levels[found % np.uint64(_SLOTS)].astype(np.uint64) << np.uint64(58)
    key = level | mix(found ^ np.uint64(order)) >> np.uint64(6)
    return np.partition(key, n - 1)[:n] if n < len(key) else key


def _is_early(percent: int) -> Column:
    """Whether a shingle lies so early in a set that a similar set of at least ``n`` elements has one of these."""
    return F.col("place") <= F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent))


def _arrays(docs: DataFrame, width: int, kind: str, made: dict[str, Callable[[np.ndarray], np.ndarray]]) -> DataFrame:
    """``doc_id`` and the arrays that the functions in ``made`` take from a document's set."""
    item, values = (pa.int32(), np.int32) if kind == "int" else (pa.int64(), np.int64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set((text or "").encode(), width) for text in batch.column("text").to_pylist()]
            columns = [pa.array([make(found).astype(values) for found in sets], pa.list_(item)) for make in made.values()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *made])

    columns = ", ".join(f"{name} array<{kind}>" for name in made)
    return docs.mapInArrow(rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}")


def _similar(common: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether ``common`` elements make two sets of ``a`` and ``b`` elements similar enough."""
    return common * (100 + percent) >= (a + b) * percent


def _as(rows: DataFrame, side: str) -> DataFrame:
    return rows.select(*(F.col(name).alias(f"{name}_{side}") for name in rows.columns))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` per cent, and
    ``component_id`` is the smallest id that links lead to. A text with fewer
    words is one shingle. A null text or one without words is linked with
    nothing. Ids should be unique; rows that share one count as linked.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = stored(
        texts.mapInArrow(lambda b: _sets(b, width), f"doc_id {kind}, n_shingles long, digest binary, slot int, n long"), "shingle-sets"
    )
    sized = measured.where("slot is null").select("doc_id", "n_shingles", "digest")
    groups = sized.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("same_as"), F.first("n_shingles").alias("n"))
    groups = stored(groups, "equal-sets")

    levels = spark.sparkContext.broadcast(_commonness(measured))
    prefixes = _arrays(texts, width, "bigint", {"prefix": lambda found: np.sort(_prefix(found, percent, levels.value, 0))})

    # Where the shingles of a prefix lie in it, if more than one set has them and one of these early.
    sets = groups.select(F.col("same_as").alias("doc_id"), "n")
    places = prefixes.join(sets, "doc_id").select("doc_id", "n", F.posexplode("prefix").alias("place", "shingle")).withColumn("early", _is_early(percent))
    same = Window.partitionBy("shingle")
    shared = places.withColumns({"sets": F.count("*").over(same), "any_early": F.max("early").over(same)})
    places = stored(shared.where("sets > 1 and any_early").drop("sets", "any_early"), "shared-shingles")

    def with_arrays(pairs: DataFrame, kind: str, made: dict[str, Callable[[np.ndarray], np.ndarray]]) -> DataFrame:
        """Pairs with arrays made from both sets; only documents in a pair are read again."""
        ids = pairs.select(F.explode(F.array("doc_id_a", "doc_id_b")).alias("doc_id")).distinct()
        needed = texts.join(stored(ids, "documents-to-compare"), "doc_id", "left_semi")
        arrays = stored(_arrays(needed, width, kind, made), "sets-to-compare")
        return pairs.join(_as(arrays, "a"), "doc_id_a").join(_as(arrays, "b"), "doc_id_b")

    def verified(pairs: DataFrame) -> DataFrame:
        """Those pairs ``doc_id_a, doc_id_b`` that pass the other orders and whose whole sets are similar."""
        others = {"second": lambda found: _prefix(found, percent, levels.value, 1), "third": lambda found: _prefix(found, percent, levels.value, 2)}
        passed = with_arrays(stored(pairs, "pairs"), "int", others)
        passed = passed.where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b"))
        compared = with_arrays(stored(passed.select("doc_id_a", "doc_id_b"), "pairs"), "bigint", {"shingles": lambda found: found})
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        return compared.where(_similar(common, F.size("shingles_a"), F.size("shingles_b"), percent)).select("doc_id_a", "doc_id_b")

    def possible(pair: DataFrame) -> Column:
        """If this is the first shingle that two sets share, what precedes it in either is not in the other."""
        rest = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
        return _similar(rest, F.col("n_a"), F.col("n_b"), percent)

    # Compare with one document per shingle: the one with the fewest shingles of its own.
    own = places.groupBy("doc_id").agg(F.min("place").alias("own"))
    chosen = places.join(own, "doc_id").groupBy("shingle").agg(F.min(F.struct("own", "doc_id", "place", "n")).alias("x"))
    chosen = chosen.select("shingle", "x.doc_id", "x.place", "x.n")
    pairs = _as(places, "a").join(_as(chosen, "b"), F.col("shingle_a") == F.col("shingle_b"))
    pairs = pairs.where(possible(pairs) & (F.col("doc_id_a") != F.col("doc_id_b"))).select("doc_id_a", "doc_id_b").distinct()
    with scratch(spark) as result:
        links = result(verified(pairs), "links")

    # Of documents that share a shingle, compare those outside the largest group with the other groups.
    with scratch(spark) as result:
        joined = components(links)
        grouped = places.join(joined, F.col("doc_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "doc_id")).drop("node")
        grouped = stored(grouped, "shared-shingles")
        largest = grouped.groupBy("shingle", "component").agg(F.count("*").alias("sets"))
        largest = largest.groupBy("shingle").agg(F.max(F.struct("sets", "component")).alias("x"), F.count("*").alias("groups"))
        largest = largest.where("groups > 1").select("shingle", F.col("x.component").alias("largest"))
        grouped = stored(grouped.join(largest, "shingle").withColumn("outside", F.col("component") != F.col("largest")).drop("largest"), "shared-shingles")
        smaller, outside = grouped.where("early"), grouped.where("outside")
        sides = [(smaller.where("outside"), grouped), (smaller.where("not outside"), outside)]
        pairs = [_as(small, "a").join(_as(large, "b"), F.col("shingle_a") == F.col("shingle_b")) for small, large in sides]
        pairs = pairs[0].unionByName(pairs[1]).where("n_a <= n_b and component_a <> component_b")
        pairs = pairs.where(possible(pairs))
        pairs = pairs.select(F.least("doc_id_a", "doc_id_b").alias("doc_id_a"), F.greatest("doc_id_a", "doc_id_b").alias("doc_id_b")).distinct()
        joined = result(components(links.unionByName(verified(pairs))), "components")

    groups = groups.join(joined, F.col("same_as") == F.col("node"), "left")
    groups = groups.select("digest", F.coalesce("component", "same_as").alias("component"))
    return sized.join(groups, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The documents that stay: of each group the one with the smallest id."""
    dropped = near_duplicates(docs, width, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(stored(dropped, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of all documents that share nine tenths of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), width=3, percent=90)
