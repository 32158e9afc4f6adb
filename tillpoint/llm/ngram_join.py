"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

Hashes split large sets into parts of under about 256 shingles. If two sets are similar, they
are so in at least one part, and there they share one of the rarest shingles, so only documents
that share such a key meet. The documents of a key form a tree of signatures: each node holds
the OR of its documents' bitmaps of the part and the range of their set sizes, and pairs of
nodes are descended together while their documents could still overlap enough. Documents of a
very frequent key count as connected without that. What is connected
forms candidate groups, of which whole sets are compared: in one task, or for large groups in
passes over all tasks. Documents with equal sets are handled as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.hash_filters import connected_components, hash_filter, in_filter
from tillpoint.llm.storage import stored
from tillpoint.llm.words import blocks, hash_words, mixed

_CELLS = 1 << 18
_BITS = 256
_FAN_OUT = 16
_KEY_LIMIT = 2_000  # documents of a key that one task compares
_PROBES = 4_096
_COMMON = 1_024
_PROBE_BYTES = 1 << 23
_GROUP_BYTES = 1 << 25  # shingle sets that one task compares


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words form one shingle."""
    words = hash_words(column, fold_case=True)
    hashes = words.windows(length)
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= length:
            yield np.unique(hashes[a:b - length + 1])
        else:
            yield mixed(np.bitwise_xor.reduce(mixed(words.hashes[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)), keepdims=True)) if b > a else hashes[:0]


def _cell_counts(documents: DataFrame, length: int) -> np.ndarray:
    """How often shingles of each of 262144 hash cells occur in the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CELLS, np.int64)
        for block in blocks(batches):
            words = hash_words(block.column("text"), fold_case=True)
            places = words.window_places(length)
            if len(places):
                counts += np.bincount((words.windows(length)[places] & np.uint64(_CELLS - 1)).astype(np.int64), minlength=_CELLS)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    table = documents.select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(_CELLS, np.int64)
    out[table.column("cell").to_numpy()] = table.column("n").to_numpy()
    return out


def least_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The smallest intersection at which sets of these sizes reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def _key_count(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's rarest shingles must be looked at to miss no partner."""
    return np.where(size > 0, size - -(-percent * size // 100) + 1, 0)


def _part_count(size: int) -> int:
    """Into how many parts a set of this size is split: a power of 4, for 64 to 255 shingles a part."""
    return 4 ** max(0, (size.bit_length() - 7) // 2)


def _keys_and_parts(shingles: np.ndarray, sizes: np.ndarray, frequency: np.ndarray, percent: int) -> tuple[pa.Array, pa.Array]:
    """For each set the rarest shingles of its parts, and (keys, size, bitmap) of each part.

    `shingles` holds sets of these sizes one after another. A pair of sets is compared in the
    parts of the smaller one, so a set that may have partners with fewer parts is also split
    like them. The keys of different splits differ.
    """
    counts = {n: sorted({_part_count(n), _part_count(-(-percent * n // 100))}) for n in set(sizes.tolist())}
    owner, count = np.array([(k, c) for k, n in enumerate(sizes.tolist()) for c in counts[n]], np.int64).T
    lengths = sizes[owner]
    split = np.repeat(np.arange(len(owner)), lengths)
    at = np.arange(len(split)) + np.repeat(np.cumsum(sizes)[owner] - np.cumsum(lengths), lengths)
    held = shingles[at]
    part = (np.cumsum(count) - count)[split] + ((held >> np.uint64(32)).astype(np.int64) & (count[split] - 1))
    order = np.argsort((part << 44) + frequency[at], kind="stable")
    part_sizes = np.bincount(part, minlength=count.sum())
    taken = _key_count(part_sizes, percent)
    place = np.arange(len(part)) - np.repeat(np.cumsum(part_sizes) - part_sizes, part_sizes)
    chosen = order[place < np.repeat(taken, part_sizes)]
    keys = held[chosen] ^ count[split[chosen]].astype(np.uint64)
    bits = np.zeros(len(taken) * _BITS, bool)
    bits[part * _BITS + (held & np.uint64(_BITS - 1)).astype(np.int64)] = True
    parts = np.column_stack([taken, part_sizes, np.packbits(bits).view(np.int64).reshape(len(taken), -1)])
    n_keys = np.bincount(owner[split[chosen]], minlength=len(sizes))
    n_parts = np.bincount(owner, count, minlength=len(sizes)).astype(np.int64)
    return _lists(keys.view(np.int64), n_keys), _lists(parts.ravel(), n_parts * parts.shape[1])


def _digests(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for each set that tell sets apart."""
    ends = np.cumsum(sizes)
    halves = []
    for salt in (0, 0x5BD1E995):
        sums = np.zeros(len(shingles) + 1, np.uint64)
        np.cumsum(mixed(shingles ^ np.uint64(salt)), out=sums[1:])
        halves.append((sums[ends] - sums[ends - sizes]).view(np.int64))
    return halves[0], halves[1]


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values))


def _documents_with_keys(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """doc_id, set size, a 128-bit digest of the set, its rarest shingles and its parts."""
    order = documents.sparkSession.sparkContext.broadcast(_cell_counts(documents, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = list(shingle_sets(block.column("text"), length))
            sizes, shingles = np.array([len(s) for s in sets]), np.concatenate(sets)
            frequency = order.value[(shingles & np.uint64(_CELLS - 1)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes), *map(pa.array, _digests(shingles, sizes)),
                 *_keys_and_parts(shingles, sizes, frequency, percent)],
                ["doc_id", "size", "digest_a", "digest_b", "keys", "parts"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, size long, digest_a long, digest_b long, keys array<long>, parts array<long>")


def _may_link(bits_a, bits_b, low_a, high_a, low_b, high_b, part_a, part_b, spare_a, spare_b, percent):
    """Whether documents below two nodes could be similar in the part.

    `low` and `high` bound the sizes of whole sets, `part` is the least size of the part.
    Shingles that fell on one bit (`spare`) are not seen in the bitmap.
    """
    shared = np.bitwise_count(bits_a & bits_b).sum(axis=-1).astype(np.int64) + np.minimum(spare_a, spare_b)
    sizes_fit = (100 * high_a >= percent * low_b) & (100 * high_b >= percent * low_a)
    return sizes_fit & (shared >= least_overlap(part_a, part_b, percent))


class SignatureTree:
    """Levels of nodes over documents sorted by size; level 0 holds the documents."""

    def __init__(self, bits: np.ndarray, size: np.ndarray, part: np.ndarray, spare: np.ndarray):
        self.levels = [(bits, size, size, part, spare)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, part, spare = self.levels[-1]
            at = np.arange(0, len(bits), _FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                                np.minimum.reduceat(part, at), np.maximum.reduceat(spare, at)))

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of documents (a < b) that the bounds cannot rule out."""
        a = b = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            bits, low, high, part, spare = self.levels[depth]
            kept = [np.zeros((2, 0), np.int64)]
            for k in range(0, len(a), 1 << 12):
                x, y = a[k:k + (1 << 12)], b[k:k + (1 << 12)]
                if depth < len(self.levels) - 1:
                    step = np.arange(_FAN_OUT)
                    x, y = (np.broadcast_to(v, (len(x), _FAN_OUT, _FAN_OUT)).ravel() for v in (
                        (x[:, None] * _FAN_OUT + step)[:, :, None], (y[:, None] * _FAN_OUT + step)[:, None, :]))
                    inside = (x < len(bits)) & (y < len(bits)) & (x <= y if depth else x < y)
                    x, y = x[inside], y[inside]
                fits = _may_link(bits[x], bits[y], low[x], high[x], low[y], high[y], part[x], part[y], spare[x], spare[y], percent)
                kept.append(np.stack([x[fits], y[fits]]))
            a, b = np.concatenate(kept, axis=1)
        return a[a < b], b[a < b]


def _candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect the documents of each key that may be similar.

    A document gets one pair for each key, with the first document it is connected to. Rows
    arrive sorted by key. Keys with few documents are compared many at a time, those with more
    through a tree.
    """
    words = _BITS // 64

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            table = held if batch is None else pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if table is None or table.num_rows == 0:
                continue
            key = table.column("key").to_numpy()
            last = table.num_rows if batch is None else int(np.searchsorted(key, key[-1]))
            held = table.slice(last)
            if last:
                yield _pairs_of_keys(table.slice(0, last), percent, words)

    return entries.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _pairs_of_keys(table: pa.Table, percent: int, words: int) -> pa.RecordBatch:
    key, doc, size, part = (table.column(c).to_numpy() for c in ("key", "doc_id", "size", "part"))
    bits = np.stack([table.column(f"bits{k}").to_numpy().view(np.uint64) for k in range(words)], axis=1)
    spare = part - np.bitwise_count(bits).sum(axis=1).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    counts = np.diff(np.append(starts, len(key)))
    found = []
    for step in range(1, _FAN_OUT):  # small groups: each document with the one `step` places on
        x = np.flatnonzero(np.repeat(counts, counts) <= _FAN_OUT)
        x = x[x + step < len(key)]
        x = x[key[x] == key[x + step]]
        y = x + step
        fits = _may_link(bits[x], bits[y], size[x], size[x], size[y], size[y], part[x], part[y], spare[x], spare[y], percent)
        found.append((x[fits], y[fits]))
    for start, count in zip(starts[counts > _FAN_OUT], counts[counts > _FAN_OUT], strict=True):
        members = start + np.argsort(size[start:start + count], kind="stable")
        a, b = SignatureTree(bits[members], size[members], part[members], spare[members]).pairs(percent)
        found.append((members[a], members[b]))
    a, b = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    first, before = np.arange(len(key)), None
    while before is None or (first != before).any():
        before = first.copy()
        np.minimum.at(first, a, before[b])
        np.minimum.at(first, b, before[a])
        first = first[first]
    b = np.flatnonzero(first != np.arange(len(key)))
    a, b = doc[first[b]], doc[b]
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


class _Postings:
    """Which of some sets hold a shingle."""

    def __init__(self, shingles: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in shingles])
        self.terms, self.term, self.counts = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
        self.holders = np.repeat(np.arange(len(shingles)), self.sizes)[np.argsort(self.term, kind="stable")]
        self.ends = np.cumsum(self.counts)

    def shared(self, terms: np.ndarray) -> np.ndarray:
        """How many of these terms (places in `terms`) each set holds."""
        lengths = self.counts[terms]
        places = np.repeat(self.ends[terms] - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        return np.bincount(self.holders[places], minlength=len(self.sizes))


def _components(shingles: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set of a group the first one that links lead to.

    One pass over the postings of a set's shingles counts what it shares with all others. Sets
    that are in the largest component by then need no pass: their links to the rest are found
    from the other side.
    """
    n = len(shingles)
    postings = _Postings(shingles)
    sizes = postings.sizes
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    component, waiting = np.arange(n), np.ones(n, bool)
    while True:
        left = np.flatnonzero(waiting & (component != np.bincount(component).argmax()))
        if len(left) == 0:
            return component
        at = left[0]
        waiting[at] = False
        shared = postings.shared(postings.term[bounds[at]:bounds[at + 1]])
        joined = np.unique(component[100 * shared >= percent * (sizes + sizes[at] - shared)])
        component[np.isin(component, joined)] = joined[0]


def _against_probes(probes, percent: int):
    """Compares every set with all probes.

    A document gets one row for each set of probes that it is linked with and that no earlier
    row of the task has connected, or else a row with itself. `nearness` sums its similarities.
    Shingles that many probes hold are counted by a matrix product, the others by postings.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, postings = probes.value
        first = np.arange(len(ids))
        common = np.argsort(-postings.counts, kind="stable")[:_COMMON]
        column = np.full(len(postings.terms), -1)
        column[common] = np.arange(len(common))
        holds = np.zeros((len(common), len(ids)), np.float32)
        of_term = np.repeat(column, postings.counts)
        holds[of_term[of_term >= 0], postings.holders[of_term >= 0]] = 1
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in part.column("shingles")]
                held, others = np.zeros((len(sets), len(common)), np.float32), []
                for k, shingles in enumerate(sets):
                    terms = np.minimum(np.searchsorted(postings.terms, shingles), len(postings.terms) - 1)
                    terms = terms[postings.terms[terms] == shingles]
                    at = column[terms]
                    held[k, at[at >= 0]] = 1
                    others.append(terms[at < 0])
                counts = (held @ holds).astype(np.int64)
                for doc, shingles, shared, terms in zip(part.column("doc_id").to_pylist(), sets, counts, others, strict=True):
                    if len(terms):
                        shared = shared + postings.shared(terms)
                    either = postings.sizes + len(shingles) - shared
                    linked = np.unique(first[100 * shared >= percent * either])
                    nearness = float((shared / either).sum())
                    rows += [(doc, int(ids[k]), nearness) for k in linked] or [(doc, doc, nearness)]
                    if len(linked) > 1:
                        first[np.isin(first, linked)] = linked[0]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True) if rows else ((), (), ()), (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                ["doc_id", "probe", "nearness"])

    return run


def _compare_in_passes(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, component_id) within groups that are too large for one task.

    Each pass compares some documents, the probes, with all others, which stay spread over the
    tasks. Documents in the largest component of their group need not become probes, as in
    `_components`. Those nearest to the earlier probes come first: in a group of near copies
    they resemble most others, so that few passes connect it.
    """
    state = stored(sets.select("doc_id", F.col("component").alias("group"), F.length("shingles").alias("bytes"),
                               F.col("doc_id").alias("component_id"), F.lit(True).alias("waiting"), F.lit(0.0).alias("nearness")), "passes")
    most = 64
    while True:
        largest = (state.groupBy("group", "component_id").count().groupBy("group")
                   .agg(F.max_by("component_id", F.struct("count", "component_id")).alias("component_id")))
        left = state.where("waiting").join(F.broadcast(largest), ["group", "component_id"], "left_anti")
        chosen = left.orderBy(F.desc("nearness"), F.xxhash64("doc_id")).select("doc_id", "bytes").limit(most).collect()
        if not chosen:
            return state.select("doc_id", "component_id")
        fitting = int(np.searchsorted(np.cumsum([r["bytes"] for r in chosen]), _PROBE_BYTES, side="right"))
        chosen = [r["doc_id"] for r in chosen[:max(fitting, 1)]]
        rows = sets.where(F.col("doc_id").isin(chosen)).select("doc_id", "shingles").collect()
        probes = sets.sparkSession.sparkContext.broadcast(
            (np.array([r["doc_id"] for r in rows]), _Postings([np.frombuffer(r["shingles"], np.uint64) for r in rows])))
        found = stored(sets.select("doc_id", "shingles").mapInArrow(
            _against_probes(probes, percent), "doc_id long, probe long, nearness double"), "probe-links")
        probes.destroy()  # else the copies of all passes stay on the executors' disks
        links = found.select(F.col("doc_id").alias("a"), F.col("probe").alias("b")).unionAll(state.select("doc_id", "component_id"))
        joined = connected_components(links.where("a != b")).select(F.col("id").alias("doc_id"), F.col("component").alias("joined"))
        near = found.groupBy("doc_id").agg(F.max("nearness").alias("nearness"))
        state = stored(state.drop("nearness").join(near, "doc_id").join(joined, "doc_id", "left").select(
            "doc_id", "group", "bytes", F.coalesce("joined", "component_id").alias("component_id"),
            (F.col("waiting") & ~F.col("doc_id").isin(chosen)).alias("waiting"), "nearness"), "passes")
        most = min(4 * most, _PROBES)


def _compare(sets: DataFrame, percent: int, group_limit: int) -> DataFrame:
    """(doc_id, component_id) from comparing whole sets within candidate groups.

    A group's sets go to one task, unless it has more than `group_limit` documents or its sets
    take more than `_GROUP_BYTES`.
    """
    sizes = sets.groupBy("component").agg(F.count("*").alias("n"), F.sum(F.length("shingles")).alias("bytes"))
    large = stored(sizes.where((F.col("n") > group_limit) | (F.col("bytes") > _GROUP_BYTES)).select("component"), "large-groups")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        ids = group["doc_id"].to_numpy()
        first = _components([np.frombuffer(s, np.uint64) for s in group["shingles"]], percent)
        return pd.DataFrame({"doc_id": ids, "component_id": ids[first]})

    linked = sets.join(large, "component", "left_anti").groupBy("component").applyInPandas(link, "doc_id long, component_id long")
    if large.isEmpty():
        return linked
    members = stored(sets.join(F.broadcast(large), "component", "left_semi").select(sets.columns), "large-group-sets")
    return linked.unionAll(_compare_in_passes(members, percent))


def near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80, group_limit: int = 5_000) -> DataFrame:
    """Per row: doc_id, n_shingles and component_id.

    Documents are linked where 100 * shared shingles >= percent * all shingles of the two,
    and `component_id` is the smallest doc_id that links lead to. Letters A-Z count as lower
    case. A text with fewer words than a shingle is one shingle; null texts and texts without
    words have none and stay alone, as do rows with a null doc_id. Rows that share a doc_id
    count as linked with whatever any of them is linked with.
    """
    spark = documents.sparkSession
    rows = stored(_documents_with_keys(documents, length, percent), "shingle-keys")
    filled = rows.where("size > 0 AND doc_id IS NOT NULL")
    # Distinct sets are numbered in the order of their first doc_id; the number is their doc_id until they are linked.
    classes = filled.groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("first")).orderBy("first", "digest_a", "digest_b")
    classes = stored(classes.withColumn("set_id", F.monotonically_increasing_id()), "equal-sets")
    firsts = filled.withColumnRenamed("doc_id", "first").join(classes, ["first", "digest_a", "digest_b"])
    firsts = stored(firsts.select(F.col("set_id").alias("doc_id"), "size", "keys", "parts").dropDuplicates(["doc_id"]), "distinct-sets")
    shared = (firsts.select("doc_id", F.explode("keys").alias("key")).groupBy("key")
              .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n")).where("a < b"))
    shared = stored(shared.select("key", F.when(F.col("n") > min(group_limit, _KEY_LIMIT), F.col("a")).alias("a")), "shared-keys")
    bitmap = spark.sparkContext.broadcast(hash_filter(shared, "key"))
    entries = firsts.mapInArrow(
        _entries(bitmap), "key long, doc_id long, size long, part long, " + ", ".join(f"bits{k} long" for k in range(_BITS // 64)))
    frequent = F.broadcast(shared.where("a IS NOT NULL"))
    joined = firsts.select(F.col("doc_id").alias("b"), F.explode("keys").alias("key")).join(frequent, "key").where("a < b")
    pairs = _candidate_pairs(entries.join(frequent, "key", "left_anti"), percent).unionAll(joined.select("a", "b").distinct())
    groups = stored(connected_components(pairs).withColumnRenamed("id", "set_id").join(classes, "set_id"), "candidate-groups")
    members = spark.sparkContext.broadcast(hash_filter(groups.select(F.xxhash64("first").alias("hash")), "hash"))
    sets = (documents.select("doc_id", "text", F.xxhash64("doc_id").alias("hash")).mapInArrow(
        _whole_sets(members, length), "first long, digest_a long, digest_b long, shingles binary")
        .join(groups, ["first", "digest_a", "digest_b"]).select(F.col("set_id").alias("doc_id"), "component", "shingles").dropDuplicates(["doc_id"]))
    linked = stored(_compare(stored(sets, "shingle-sets"), percent, group_limit), "linked")
    linked = _join_texts_of_ids(filled, classes, linked)
    names = classes.select(F.col("set_id").alias("component_id"), F.col("first").alias("name"))
    linked = linked.join(names, "component_id").select(F.col("doc_id").alias("set_id"), "name")
    classes = classes.join(linked, "set_id", "left").select("digest_a", "digest_b", F.coalesce("name", "first").alias("component_id"))
    component = F.when((F.col("size") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id"))
    return rows.drop("keys", "parts").join(classes, ["digest_a", "digest_b"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))


def _join_texts_of_ids(filled: DataFrame, classes: DataFrame, linked: DataFrame) -> DataFrame:
    """Connects the sets of rows that share a doc_id but differ in text."""
    digest = F.struct("digest_a", "digest_b")
    several = filled.groupBy("doc_id").agg(F.min(digest).alias("low"), F.max(digest).alias("high")).where("low != high")
    several = stored(several.select("doc_id"), "ids-with-several-texts")
    if several.isEmpty():
        return linked
    held = stored(filled.join(several, "doc_id", "left_semi").select("doc_id", "digest_a", "digest_b").distinct()
                  .join(classes, ["digest_a", "digest_b"]).select("doc_id", "set_id"), "sets-of-ids")
    links = held.join(held.groupBy("doc_id").agg(F.min("set_id").alias("to")), "doc_id").select(F.col("set_id").alias("a"), F.col("to").alias("b"))
    links = links.unionAll(linked.select("doc_id", "component_id")).where("a != b")
    return connected_components(links).select(F.col("id").alias("doc_id"), F.col("component").alias("component_id"))


def _entries(bitmap):
    """One row per document and key that another document may share, with the signature of the key's part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys").flatten().to_numpy()
            width = 2 + _BITS // 64
            parts = batch.column("parts").flatten().to_numpy().reshape(-1, width)
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column("parts").offsets.to_numpy()) // width)
            held = in_filter(bitmap.value, keys.view(np.uint64))
            at = np.repeat(np.arange(len(parts)), parts[:, 0])[held]
            out = [keys[held], batch.column("doc_id").to_numpy()[row[at]], batch.column("size").to_numpy()[row[at]], *parts[at, 1:].T]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out],
                                             ["key", "doc_id", "size", "part", *[f"bits{k}" for k in range(_BITS // 64)]])

    return run


def _whole_sets(members, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.filter(pa.array(in_filter(members.value, batch.column("hash").to_numpy().view(np.uint64))))
            for block in blocks(iter([kept])):
                sets = list(shingle_sets(block.column("text"), length))
                digests = _digests(np.concatenate(sets), np.array([len(s) for s in sets]))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), *map(pa.array, digests), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["first", "digest_a", "digest_b", "shingles"])

    return run
