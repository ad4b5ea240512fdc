"""Token ids in compressed shards: Re-Pair grammars with random access.

Documents are written in ascending id order. A shard is a table row that holds
a run of whole documents: the rules ``nonterminal -> pair`` found in it, how
many ids each symbol expands to, the symbols left after all replacements, and
where each document ends among them. A rule never spans two documents, so one
document is decoded from its own symbols and the rules alone.

Symbols are unsigned 16-bit numbers where ids and rules fit, otherwise 32-bit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm.tables import documents, prepare_workers
from tierflow.llm.tokens import encoder, tokenizer_file
from tierflow.session import new_run_root

END_ID = 2
SHARD_IDS = 1 << 20
# A rule takes as much room as four of the 16-bit symbols that it saves.
MIN_PAIRS = 5
_SLOTS = 1 << 16
_SHARD = "part long, place long, n_ids long, first_doc {0}, last_doc {0}, doc_ids array<{0}>, ends array<long>, first_rule long, rules binary, expansions binary, symbols binary"


def compress(ids: np.ndarray, end_id: int, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules (pairs of symbols) of a sequence of ids below ``first_rule``.

    Each round replaces the most frequent pairs, from left to right, until none
    occurs ``MIN_PAIRS`` times. Nothing is joined to what follows ``end_id``.
    Rules that need 32-bit symbols are only kept if the whole gets smaller by them.
    """
    narrow, short = 1 << 16, None
    most = max(narrow, first_rule + len(ids) // MIN_PAIRS + 1)
    pair_kind, bits = (np.uint32, 16) if most == 1 << 16 else (np.uint64, 32)
    symbols, rules = ids.astype(pair_kind), []
    last = np.zeros(most, dtype=bool)
    last[end_id] = True
    least = len(symbols)
    while len(symbols) > 1 and first_rule + len(rules) < most:
        if first_rule + len(rules) == narrow:
            short = symbols.copy(), len(rules)
        room = (narrow if first_rule + len(rules) < narrow else most) - first_rule - len(rules)
        pairs = symbols[:-1] << pair_kind(bits) | symbols[1:]
        slots = (pairs ^ pairs >> pair_kind(bits - 4)) & pair_kind(_SLOTS - 1)
        totals = np.bincount(slots, minlength=_SLOTS)
        least = max(MIN_PAIRS, min(least // 2, int(totals.max()) // 8))

        # Only pairs in a slot with enough of them can be frequent; these are counted exactly.
        found = np.flatnonzero((totals >= least)[slots])
        found = found[~last[symbols[found]]]
        chosen, rule, counts = np.unique(pairs[found], return_inverse=True, return_counts=True)
        hot = np.flatnonzero(counts >= least)
        hot = np.sort(hot[np.argsort(-counts[hot], kind="stable")][:room])
        if not len(hot):
            if least == MIN_PAIRS:
                break
            continue
        number = np.full(len(chosen), -1)
        number[hot] = np.arange(len(hot))
        chosen, rule = chosen[hot], number[rule]
        found, rule = found[rule >= 0], rule[rule >= 0]

        # Of overlapping pairs in a row, every other one is replaced.
        place = np.arange(len(found))
        run = np.maximum.accumulate(np.where(np.diff(found, prepend=-2) > 1, place, 0))
        apart = (place - run) % 2 == 0
        found, rule = found[apart], rule[apart]

        names = first_rule + len(rules) + np.arange(len(chosen))
        last[names] = last[chosen & pair_kind((1 << bits) - 1)]
        rules.extend(zip((chosen >> pair_kind(bits)).tolist(), (chosen & pair_kind((1 << bits) - 1)).tolist()))
        symbols[found] = names[rule]
        stay = np.ones(len(symbols), dtype=bool)
        stay[found + 1] = False
        symbols = symbols[stay]
    if short and 2 * len(short[0]) + 8 * short[1] <= 4 * len(symbols) + 12 * len(rules):
        symbols, rules = short[0], rules[: short[1]]
    return symbols, np.array(rules, dtype=np.int64).reshape(-1, 2)


def expansion_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Number of ids behind each rule; rules only use earlier ones."""
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(lengths[x - first_rule] if x >= first_rule else 1 for x in pair))
    return np.array(lengths, dtype=np.int64)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids behind any stretch of symbols."""
    texts: list[np.ndarray] = []
    for pair in rules.tolist():
        texts.append(np.concatenate([texts[x - first_rule] if x >= first_rule else np.array([x]) for x in pair]))
    flat = np.concatenate([np.arange(first_rule), *texts]).astype(np.uint32)
    sizes = np.concatenate([np.ones(first_rule, dtype=np.int64), lengths])
    starts = np.cumsum(sizes) - sizes
    n = sizes[symbols]
    return flat[np.repeat(starts[symbols] - (np.cumsum(n) - n), n) + np.arange(n.sum())]


def expand_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int, start: int, n: int) -> list[int]:
    """Up to ``n`` ids from ``start`` on behind some symbols. Only rules that the range touches are followed."""
    sizes = np.ones(len(symbols), dtype=np.int64)
    replaced = symbols >= first_rule
    sizes[replaced] = lengths[symbols[replaced] - first_rule]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, start + n) + 1
    skip = start - int(sizes[:first].sum())
    found: list[int] = []
    waiting = symbols[first:last][::-1].tolist()
    while waiting and len(found) < n:
        symbol = waiting.pop()
        size = 1 if symbol < first_rule else int(lengths[symbol - first_rule])
        if skip >= size:
            skip -= size
        elif symbol < first_rule:
            found.append(symbol)
        else:
            waiting.extend(rules[symbol - first_rule][::-1].tolist())
    return found


def _width(first_rule: int, rules: int) -> str:
    return "<u2" if first_rule + rules <= 1 << 16 else "<u4"


def _shards(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    ids_of = encoder(tokenizer)
    first_rule = max(ids_of.size, end_id + 1)
    end = end_id.to_bytes(4, "little")
    doc_ids: list = []
    texts: list[bytes] = []
    part, place, size = TaskContext.get().partitionId(), 0, 0

    def shard() -> pa.RecordBatch:
        symbols, rules = compress(np.frombuffer(b"".join(texts), dtype="<u4"), end_id, first_rule)
        lengths = expansion_lengths(rules, first_rule)
        covered = np.cumsum(np.concatenate([np.ones(first_rule, dtype=np.int64), lengths])[symbols])
        ends = np.searchsorted(covered, np.cumsum([len(x) // 4 for x in texts])) + 1
        kind = _width(first_rule, len(rules))
        known = [doc_id for doc_id in doc_ids if doc_id is not None] or [None]
        values = (part, place, size, known[0], known[-1], doc_ids, ends, first_rule, rules.astype(kind).tobytes(), lengths.astype("<u4").tobytes(), symbols.astype(kind).tobytes())
        kinds = (*[pa.int64()] * 3, id_kind, id_kind, pa.list_(id_kind), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 3)
        return pa.RecordBatch.from_arrays(
            [pa.array([v], t) for v, t in zip(values, kinds)],
            ["part", "place", "n_ids", "first_doc", "last_doc", "doc_ids", "ends", "first_rule", "rules", "expansions", "symbols"],
        )

    for batch in batches:
        id_kind = batch.schema.field("doc_id").type
        encoded = ids_of.encode(text or "" for text in batch.column("text").to_pylist())
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
            doc_ids.append(doc_id)
            texts.append(ids + end)
            size += len(ids) // 4 + 1
            if size >= SHARD_IDS:
                yield shard()
                doc_ids, texts, place, size = [], [], place + size, 0
    if texts:
        yield shard()


def write_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs``, append ``end_id`` to each document and write compressed shards to ``path``.

    Part files ascend by ``doc_id``, and so do the shards in them; null ids come
    first. A null or empty text is written as ``end_id`` alone, a repeated row
    as often as it occurs.
    """
    prepare_workers(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = ordered.mapInArrow(lambda batches: _shards(batches, tokenizer, end_id), _SHARD.format(kind))
    shards.write.option("compression", "zstd").parquet(path)


def _tables(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Symbols, rules, expansion lengths and first rule of a shard."""
    first, lengths = row["first_rule"], np.frombuffer(row["expansions"], dtype="<u4").astype(np.int64)
    kind = _width(first, len(lengths))
    return np.frombuffer(row["symbols"], dtype=kind), np.frombuffer(row["rules"], dtype=kind).reshape(-1, 2), lengths, first


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            symbols, rules, lengths, first = _tables(row)
            ids = expand(symbols, rules, lengths, first).astype("<u4").tobytes()
            covered = np.cumsum(np.concatenate([np.ones(first, dtype=np.int64), lengths])[symbols])
            ends = covered[np.array(row["ends"]) - 1]
            starts = np.concatenate([[0], ends[:-1]])
            some = [ids[a * 4 : b * 4] for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    pa.array(starts + row["before"] + row["place"]),
                    pa.array(ends - starts),
                    pa.array(some, pa.binary()),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Decode all shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian, 32-bit).

    ``start`` is the number of ids of all documents before it in the order of the files.
    """
    prepare_workers(spark)
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("total"))
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    placed = shards.join(F.broadcast(parts), "part")
    return placed.mapInArrow(_documents, f"doc_id {kind}, start long, n_tokens long, ids binary")


def read_some_ids(spark: SparkSession, path: str, doc_ids: Sequence, start: int = 0, n: int | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` of a few documents, or of ``n`` ids from ``start`` on in each.

    Opens only shards whose range of document ids fits, and expands only what is
    asked for. Documents that aren't there, and ids beyond a document's end, are left out.
    """
    prepare_workers(spark)
    shards = spark.read.parquet(path)
    kind = shards.schema["first_doc"].dataType.simpleString()
    wanted = frozenset(doc_ids)
    if not wanted:
        return spark.createDataFrame([], f"doc_id {kind}, ids array<long>")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols, *rest = _tables(row)
                bounds = zip(row["doc_ids"], [0, *row["ends"]], row["ends"])
                found = [(doc_id, expand_range(symbols[a:b], *rest, start, 1 << 62 if n is None else n)) for doc_id, a, b in bounds if doc_id in wanted]
                ids = [pa.array([x[0] for x in found], batch.schema.field("first_doc").type), pa.array([x[1] for x in found], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(ids, ["doc_id", "ids"])

    near = shards.where((F.col("last_doc") >= min(wanted)) & (F.col("first_doc") <= max(wanted)))
    return near.where(F.exists("doc_ids", lambda x: x.isin(list(wanted)))).mapInArrow(ranges, f"doc_id {kind}, ids array<long>")


def compressed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents as compressed shards and return what the files hold of each."""
    path = new_run_root(spark, "compressed-ids")
    write_ids(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"), path)
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
