"""Similarity join of documents on their sets of word shingles, exact at a Jaccard threshold.

Candidates come from PartEnum signatures.  Set sizes are cut into bands so that two similar sets fall
into the same or neighbouring bands.  Two similar sets of a band differ in at most ``d`` shingles, so when
the space of shingles is cut into more than ``d`` parts, some part holds exactly the same shingles in
both.  One signature per part therefore finds every similar pair.

Sets that share a signature are first compared by short sketches, which never rule out a similar pair.  Sets
that pass, directly or through others, form a candidate group, whose shingles are then compared exactly.  Both
steps work on blocks of bounded size, so a very common signature or a very large group is spread over many tasks
and no list of all its pairs is ever made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.components import connected_components
from lakecheck.llm.joins import checked_broadcast
from lakecheck.llm.text_arrays import SHINGLE_BITS, distinct_shingles, find_words, mix, returns_memory, signed, text_blocks
from lakecheck.session import checkpoint_dir

#: Sets compared with each other in one task, from each of two blocks.
BLOCK_SETS = 512
#: Bits of the shortest sketches.
SKETCH_BITS = 1024
_COLUMNS = 4096


def size_bands(largest: int, percent: int) -> np.ndarray:
    """Upper limits of the size bands: each is at most ``100 / percent`` times the smallest size of its band."""
    limits = [0]
    while limits[-1] < largest:
        limits.append(max(limits[-1] + 1, (limits[-1] + 1) * 100 // percent))
    return np.array(limits)


def band_parts(limits: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Per band, how much a set of it can differ from a similar one of it or the next band, and the number of parts.

    Some parts more than the difference are used, so that a shared part that is empty in both sets is not
    needed to find a pair, except for sets with as many empty parts as that surplus.
    """
    differ = limits * (100 - percent) // percent
    return differ, np.where(differ == 0, 1, differ + 3 + differ // 20)


def set_names(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set; equal sets have equal names, the empty set has 0."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(1)))])
    sizes = np.diff(bounds)
    return np.where(sizes > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)), np.uint64(0))


def part_signatures(values: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set number, signature) of every set, for its own size band and the one below."""
    sizes = np.diff(bounds)
    filled = np.flatnonzero(sizes)
    limits = size_bands(int(sizes.max(initial=0)), percent)
    differ, parts = band_parts(limits, percent)
    shift = np.uint64(SHINGLE_BITS)
    places = (np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64) << shift) | values
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(1)))])
    owners, signatures = [], []
    for step in (0, 1):
        band = np.searchsorted(limits, sizes[filled]) - step
        count = parts[band]
        owner = np.repeat(filled, count)
        begins = np.cumsum(count) - count
        part = np.arange(len(owner)) - np.repeat(begins, count)
        # A part is a range of shingle values, so its shingles are neighbours in the sorted set.
        width = np.repeat((1 << SHINGLE_BITS) // count + 1, count)
        start = np.searchsorted(places, (owner.astype(np.uint64) << shift) + (part * width).astype(np.uint64))
        end = np.append(start[1:], len(values))
        empty = start == end
        surplus = parts[band] - differ[band]
        many_empty = np.add.reduceat(empty.astype(np.int64), begins) >= surplus if len(owner) else surplus > 0
        label = np.repeat(band, count) << 32 | np.where(empty, (1 << 32) - 1, part)
        keep = ~empty | np.repeat(many_empty, count)
        owners.append(owner[keep])
        signatures.append(mix(sums[end] - sums[start] + mix(label.astype(np.uint64)))[keep])
    return np.concatenate(owners), np.concatenate(signatures)


def parity_sketches(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Per set, whether an odd number of shingles falls on each bit.

    One shingle more or less turns one bit, so two sets' sketches differ in no more bits than the sets do in shingles.
    A sketch has at least two bits for each shingle: on fewer, long texts that have little in common would look alike.
    """
    sizes = np.diff(bounds)
    bits = SKETCH_BITS << np.ceil(np.log2(np.maximum(2 * sizes / SKETCH_BITS, 1))).astype(np.int64)
    ends = np.cumsum(bits)
    place = np.repeat(ends - bits, sizes) + (values & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(place, minlength=int(bits.sum())) & 1
    packed = np.packbits(odd.astype(np.uint8)).tobytes()
    return [packed[low // 8 : high // 8] for low, high in zip(ends - bits, ends, strict=True)]


def sketch_distances(sketches: list[bytes]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of two equally long arrays of sketch numbers: in how many bits the sketches of each pair differ.

    The halves of a sketch, combined by exclusive or, are the same set's sketch of half the length, so the longer one of
    a pair is folded to the length of the other.
    """
    words = np.array([len(x) // 8 for x in sketches], np.int64)
    folded: dict[tuple[int, int], np.ndarray] = {}
    row = np.zeros(len(sketches), np.int64)
    for own in np.unique(words):
        members = np.flatnonzero(words == own)
        row[members] = np.arange(len(members))
        folded[own, own] = np.frombuffer(b"".join(sketches[i] for i in members), np.uint64).reshape(len(members), own)

    def fold(own: int, width: int) -> np.ndarray:
        if (own, width) not in folded:
            folded[own, width] = np.bitwise_xor.reduce(folded[own, own].reshape(-1, own // width, width), axis=1)
        return folded[own, width]

    def distances(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        out = np.zeros(len(first), np.int64)
        kinds = words[first] << 32 | words[second]
        for kind in np.unique(kinds):
            pairs, one, two = np.flatnonzero(kinds == kind), kind >> 32, kind & ((1 << 32) - 1)
            width = min(one, two)
            differ = fold(one, width)[row[first[pairs]]] ^ fold(two, width)[row[second[pairs]]]
            out[pairs] = np.bitwise_count(differ).sum(axis=1, dtype=np.int64)
        return out

    return distances


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for block in text_blocks(column):
        yield (block.first, *distinct_shingles(find_words(block), width))


def _name_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in _sets(batch.column(1), width):
                rows = batch.slice(first, len(bounds) - 1)
                yield pa.record_batch(
                    [rows.column(0), rows.column(2), pa.array(np.diff(bounds)), signed(set_names(values, bounds)),
                     pa.array(parity_sketches(values, bounds), pa.binary())],
                    ["doc_id", "row_key", "n_shingles", "set_name", "sketch"])

    return returns_memory(run)


def _sign_sets(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, bounds in _sets(batch.column(0), width):
                names = set_names(values, bounds)
                once = np.zeros(len(names), bool)
                once[np.unique(names, return_index=True)[1]] = True  # copies within a block are signed once
                owner, signatures = part_signatures(values, bounds, percent)
                keep = once[owner]
                yield pa.record_batch([signed(signatures[keep]), signed(names[owner[keep]])], ["signature", "set_name"])

    return returns_memory(run)


def _list_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, values, bounds in _sets(batch.column(0), width):
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), signed(values))
                yield pa.record_batch([signed(set_names(values, bounds)), lists], ["set_name", "shingles"])

    return returns_memory(run)


def _smallest_reachable(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the smallest one that the links lead to."""
    reach = np.arange(count)
    while True:
        lower = reach.copy()
        np.minimum.at(lower, first, reach[second])
        np.minimum.at(lower, second, reach[first])
        lower = lower[lower]
        if (lower == reach).all():
            return reach
        reach = lower


def _compare_sketches(percent: int):
    """Link the sets of each signature's block whose sizes and sketches allow them to be similar."""

    def links(table: pa.Table) -> pa.RecordBatch:
        names, sizes = table.column("set_name").to_numpy(), table.column("n_shingles").to_numpy()
        distances = sketch_distances(table.column("sketch").to_pylist())
        group = table.column("group").to_numpy()
        firsts, seconds = [], []
        step, low = 1, np.flatnonzero(group[1:] == group[:-1])
        while len(low):
            a, b = low, low + step
            total = sizes[a] + sizes[b]
            near = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
            a, b, total = a[near], b[near], total[near]
            near = (100 + percent) * distances(a, b) <= (100 - percent) * total
            firsts.append(a[near])
            seconds.append(b[near])
            step += 1
            low = low[low + step < len(group)]
            low = low[group[low + step] == group[low]]
        reach = _smallest_reachable(len(names), *(np.concatenate(x or [np.zeros(0, np.int64)]) for x in (firsts, seconds)))
        linked = np.flatnonzero(names != names[reach])
        return pa.record_batch([pa.array(names[linked]), pa.array(names[reach[linked]])], ["first", "second"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last group, which may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
            group = table.column("group").to_numpy()
            done = int(np.searchsorted(group, group[-1])) if len(group) else 0
            yield links(table.slice(0, done))
            held = table.slice(done)
        if held is not None:
            yield links(held)

    return returns_memory(run)


def similar_sets(sets: list[np.ndarray], split: int, percent: int) -> np.ndarray:
    """Which of the sets before ``split`` are similar to which from ``split`` on (all with all when it is 0)."""
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    fresh = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(fresh) - 1
    shared = np.bincount(column)[column] > 1
    column, owners = np.cumsum(fresh & shared)[shared] - 1, owners[shared]
    rows = slice(0, split or len(sets))
    common = np.zeros((rows.stop, len(sets) - split), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        first, last = np.searchsorted(column, [low, low + _COLUMNS])
        has = np.zeros((len(sets), _COLUMNS), np.float32)
        has[owners[first:last], column[first:last] - low] = 1
        common += has[rows] @ has[split:].T
    return 100 * common.astype(np.int64) >= percent * (sizes[rows, None] + sizes[None, split:] - common.astype(np.int64))


def _compare_block(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("own_block", "ascending"), ("set_name", "ascending")])
        names = table.column("set_name").to_numpy()
        blocks = table.column("own_block").to_numpy()
        lists = table.column("shingles").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
        sets = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        split = int(np.searchsorted(blocks, blocks[0], side="right")) % len(blocks)
        alike = similar_sets(sets, split, percent)
        if split:
            whole = np.zeros((len(sets), len(sets)), bool)
            whole[:split, split:] = alike
            alike = whole | whole.T
        # Enough links to join all connected sets: each to the smallest set it can reach.
        reach = _smallest_reachable(len(sets), *np.nonzero(alike))
        linked = np.flatnonzero(reach != np.arange(len(sets)))
        return pa.table({"first": names[linked], "second": names[reach[linked]]})

    return run


def _candidate_groups(docs: DataFrame, named: DataFrame, width: int, percent: int) -> DataFrame:
    """Connected groups (node, component) of sets that share a signature and whose sketches are near enough.

    Only the stored groups outlive this function, so Spark can free the signatures' shuffle files.
    """
    signed_sets = docs.select("text").mapInArrow(_sign_sets(width, percent), "signature long, set_name long")
    others = "{}(set_name) over (partition by signature order by set_name)"
    shared = signed_sets.select("*", F.expr(others.format("lag")).alias("before"), F.expr(others.format("lead")).alias("after"))
    shared = shared.where("before <> set_name or after <> set_name").select("signature", "set_name").distinct()
    own_block = F.expr(f"cast((row_number() over (partition by signature order by set_name) - 1) / {BLOCK_SETS} as int)")
    shared = shared.withColumn("own_block", own_block)
    shared = shared.withColumn("blocks", F.expr("max(own_block) over (partition by signature) + 1L"))
    # Near copies share many signatures; signatures with the same sets are compared once.
    members = F.expr("bit_xor(xxhash64(set_name)) over (partition by signature)")
    shared = shared.select(members.alias("members"), "set_name", "own_block", "blocks").distinct()
    sketches = named.select("set_name", "n_shingles", "sketch").dropDuplicates(["set_name"])
    shared = _pair_blocks(shared).join(sketches, "set_name")
    shared = shared.select(F.xxhash64("members", "low", "high").alias("group"), "set_name", "n_shingles", "sketch")
    possible = shared.repartition("group").sortWithinPartitions("group").mapInArrow(
        _compare_sketches(percent), "first long, second long")
    return connected_components(possible, "first", "second")


def _pair_blocks(rows: DataFrame) -> DataFrame:
    """Repeat each row for every pair (low, high) of blocks that its own block belongs to."""
    rows = rows.withColumn("other_block", F.explode(F.expr("sequence(0L, blocks - 1)")))
    return rows.withColumn("low", F.least("own_block", "other_block")).withColumn("high", F.greatest("own_block", "other_block"))


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` %.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of the set), component_id (the smallest doc_id
    of its group of linked documents), row_key (xxhash64 of doc_id and text, which tells apart rows that repeat a
    doc_id) and stays (whether the row is its group's first one, or linked with nothing).  A text with fewer than
    ``width`` words has its whole word sequence as its only shingle.  A NULL text or one without words has no
    shingle, is linked with nothing, and has its own doc_id as component_id.  Rows that
    repeat a doc_id are linked by their own texts.  NULL doc_ids are kept; a group that has no other gets a
    NULL component_id.  Shingles are 52-bit hashes and sets are named by 64-bit hashes, so unrelated
    documents are linked by accident in fewer than one of a billion billion pairs.  Other columns are not read.
    """
    checkpoint_dir(docs.sparkSession)
    named = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key")).mapInArrow(
        _name_sets(width), "doc_id long, row_key long, n_shingles long, set_name long, sketch binary").checkpoint()

    candidates = _candidate_groups(docs, named, width, percent)
    chosen = named.join(candidates, named.set_name == candidates.node, "left_semi")
    chosen = chosen.groupBy("set_name").agg(F.min("doc_id").alias("chosen_id")).select("chosen_id").distinct()
    chosen = checked_broadcast(chosen)
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id")), "left_semi")
    listed = texts.select("text").mapInArrow(_list_sets(width), "set_name long, shingles array<long>")
    listed = listed.dropDuplicates(["set_name"]).join(candidates.withColumnRenamed("node", "set_name"), "set_name")

    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    own = F.expr("pmod(xxhash64(set_name), blocks)")
    spread = _pair_blocks(listed.join(sizes, "component").withColumn("own_block", own))
    spread = spread.select("component", "low", "high", "own_block", "set_name", "shingles")
    links = spread.groupBy("component", "low", "high").applyInArrow(_compare_block(percent), "first long, second long")
    groups = connected_components(links, "first", "second").toDF("set_name", "set_group")

    rows = named.drop("sketch").join(groups, "set_name", "left").withColumn(
        "set_group", F.when(F.col("n_shingles") > 0, F.coalesce("set_group", "set_name")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    smallest = rows.where("set_group is not null").groupBy("set_group").agg(F.min(order).alias("smallest"))
    alone = F.col("set_group").isNull()
    return rows.join(smallest, "set_group", "left").select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("smallest.doc_id")).alias("component_id"),
        "row_key", (alone | (F.col("row_key") == F.col("smallest.row_key"))).alias("stays"))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: the row with the smallest doc_id of each group of linked documents stays.

    Documents without words all stay.  Of repeated rows one stays.
    """
    checkpoint_dir(docs.sparkSession)
    found = jaccard_components(docs, width, percent).select("row_key", "n_shingles", "stays").checkpoint()
    repeated = found.where("n_shingles > 0 and stays").groupBy("row_key").count().where("count > 1").select("row_key")
    repeated, dropped = checked_broadcast(repeated), checked_broadcast(found.where("not stays").select("row_key").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    once = rows.join(dropped, "row_key", "left_anti").join(repeated, "row_key", "left_anti")
    return once.union(rows.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])).select("row.*")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90).select(
        "doc_id", "n_shingles", "component_id")
