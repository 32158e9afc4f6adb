"""Removes byte strings that an earlier document already holds, with a distributed suffix array.

Only suffixes that can have an equal are sorted. Every string of the wanted length contains a
smallest half-length piece (by hash), its lead; equal strings have equal leads. So strings whose
lead occurs in one document only are unique, and a bitmap of the repeated leads rules most of
them out. The neighbouring strings that share a lead travel together, as one piece of text.

Sampled splitters then range-partition the pieces by their leading bytes, ties by doc_id, which
splits leads that very many documents share over several buckets. Each bucket sorts the suffixes
that begin with a lead, and the reversed text before the leads, by multikey quicksort, eight bytes
at a time. The bytes that neighbours have in common then tell which strings around the leads are
equal, so no string is sorted by itself. A lead may go on in the next bucket, so strings of a
bucket's first and last lead are compared across the boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.hash_filters import hash_filter, in_filter
from tillpoint.llm.storage import stored
from tillpoint.llm.words import blocks, mixed, text_buffers

_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 18  # bytes hashed at once
_HELD = 1 << 20  # lead hashes a task gathers before it passes them on
_LONGEST_RUN = 64
_BUCKET = 1 << 20  # text bytes for each bucket; they have up to 75,000 runs
_BYTE_VALUES = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)  # the least number with 1, 2, ... bytes
_FOUND = "doc_id long, text_key int, start long, stop long, string binary"


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                row = np.full(n, base, np.uint64)
                row[0] = 1
                setattr(cls, name, np.cumprod(row, dtype=np.uint64))


def _piece_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash for every place where `length` bytes follow."""
    n = len(data)
    if n < length:
        return np.zeros(0, np.uint64)
    _Powers.reach(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _Powers.up[:n], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * _Powers.down[:n - length + 1])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbours."""
    size, part = 1, values
    while 2 * size <= width:
        part = np.minimum(part[:-size], part[size:])
        size *= 2
    return np.minimum(part[:len(values) - width + 1], part[width - size:]) if width > size else part


class _Runs:
    """The runs of neighbouring strings with one lead that start in a segment of consecutive texts."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, begin: int, length: int):
        self.data, self.begin, self.bounds = data[begin:begin + _SEGMENT + length - 1], begin, bounds
        self.pieces = _piece_hashes(self.data, length // 2)
        least = _smallest(self.pieces, length - length // 2 + 1)
        begins = np.ones(len(least) + 1, bool)
        begins[1:-1] = least[1:] != least[:-1]
        edges = np.concatenate([bounds, np.maximum(bounds[1:] - length + 1, bounds[:-1])]) - begin
        begins[edges[(edges > 0) & (edges < len(least))]] = True
        cuts = np.flatnonzero(begins)
        starts, counts = cuts[:-1], np.diff(cuts)
        parts = -(-counts // _LONGEST_RUN)
        if len(parts) and parts.max() > 1:
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            left = np.repeat(counts, parts) - nth * _LONGEST_RUN
            starts, counts = np.repeat(starts, parts) + nth * _LONGEST_RUN, np.minimum(left, _LONGEST_RUN)
        texts = np.searchsorted(bounds, begin + starts, side="right") - 1
        fits = begin + starts + length <= bounds[texts + 1]
        self.starts, self.counts, self.texts = starts[fits], counts[fits], texts[fits]
        self.leads = mixed(least[self.starts])  # smallest values are low ones; spread them again


def _runs(column: pa.Array, length: int) -> Iterator[_Runs]:
    """All runs of a column of texts, in segments that bound the memory whatever the length of a text."""
    data, bounds = text_buffers(column)
    data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
    for begin in range(0, len(data) - length + 1, _SEGMENT):
        yield _Runs(data, bounds, begin, length)


def _lead_hashes(length: int, shift: int):
    """Packs the lead hashes of a task by their highest bits, once each, or twice if several documents have them.

    Within a slice their lowest 32 bits are sent. Leads that agree in those count as repeated,
    which costs a few sorted strings but loses none.
    """

    def packed(hashes: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        values, docs = np.concatenate(hashes), np.concatenate(ids)
        order = np.argsort(values)
        values, docs = values[order], docs[order]
        first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        several = np.minimum.reduceat(docs, first) != np.maximum.reduceat(docs, first)
        kept = np.repeat(values[first], 1 + several)
        slices = kept >> np.uint64(shift) if shift < 64 else np.zeros(len(kept), np.uint64)
        cuts = np.flatnonzero(np.concatenate([[True], slices[1:] != slices[:-1], [True]]))
        low = kept.astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array(slices[cuts[:-1]].astype(np.int32)),
             pa.array([low[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())], ["slice", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, held = [], [], 0
        for batch in batches:
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for runs in _runs(batch.column("text"), length):
                hashes.append(runs.leads)
                ids.append(docs[runs.texts])
                held += len(runs.leads)
                if held >= _HELD:
                    yield packed(hashes, ids)
                    hashes, ids, held = [], [], 0
        if held:
            yield packed(hashes, ids)

    return run


def _repeated_hashes(table: pa.Table) -> pa.Table:
    values = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table.column("hashes")]))
    return pa.table({"hash": np.unique(values[1:][values[1:] == values[:-1]])})


class _Met:
    """The texts of runs that a task has met, with the smallest doc_id of each."""

    def __init__(self):
        self.keys, self.docs = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def earlier(self, keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Which texts a document with a smaller doc_id has, in these or former rows."""
        known, which = np.unique(keys, return_inverse=True)
        least = np.full(len(known), np.iinfo(np.int64).max)
        np.minimum.at(least, which, docs)
        at = np.searchsorted(self.keys, known)
        old = at < len(self.keys)
        old[old] = self.keys[at[old]] == known[old]
        least[old] = np.minimum(least[old], self.docs[at[old]])
        self.docs[at[old]] = least[old]
        self.keys, self.docs = np.insert(self.keys, at[~old], known[~old]), np.insert(self.docs, at[~old], least[~old])
        return least[which] < docs


def _suffix_runs(bitmap, length: int):
    """Runs whose lead may be repeated, each with the text that its strings cover.

    Where the task has met the same text in a document with a smaller doc_id, the run is decided
    and goes without its text, in one row with decided neighbours. So passages of many documents
    are sent at most a few times by a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = _Met()
        for batch in batches:
            for runs in _runs(batch.column("text"), length):
                chosen = np.flatnonzero(in_filter(bitmap.value, runs.leads))
                if len(chosen) == 0:
                    continue
                starts, counts, texts = runs.starts[chosen], runs.counts[chosen], runs.texts[chosen]
                # The first string of a run holds the lead somewhere in its first half.
                inside = np.argmin(runs.pieces[starts[:, None] + np.arange(length - length // 2 + 1)], axis=1)
                data = runs.data.tobytes()
                pieces = [data[a:b] for a, b in zip(starts.tolist(), (starts + counts + length - 1).tolist(), strict=True)]
                docs = batch.column("doc_id").take(pa.array(texts))
                keys = np.fromiter(map(hash, pieces), np.int64, len(pieces)).view(np.uint64) ^ runs.leads[chosen]
                decided = met.earlier(keys, docs.to_numpy())
                for k in np.flatnonzero(decided).tolist():
                    pieces[k] = None
                starts += runs.begin - runs.bounds[texts]
                stops = starts + counts + length - 1
                goes_on = decided[1:] & decided[:-1] & (texts[1:] == texts[:-1]) & (starts[1:] <= stops[:-1])
                first = np.flatnonzero(np.concatenate([[True], ~goes_on]))
                stops = stops[np.append(first[1:], len(stops)) - 1]
                sent = pa.RecordBatch.from_arrays(
                    [docs, batch.column("text_key").take(pa.array(texts)), pa.array(starts), pa.array(inside, pa.int32()),
                     pa.array(pieces, pa.binary())], ["doc_id", "text_key", "start", "lead", "piece"]).take(pa.array(first))
                yield sent.add_column(3, "stop", pa.array(stops))

    return run


class _Suffixes:
    """Bytes read eight at a time from any place, in the order of the bytes."""

    def __init__(self, data: bytes):
        padded = data + bytes(8)
        self.words = np.ndarray((len(padded) - 7,), ">u8", padded, strides=(1,))

    def word(self, places: np.ndarray, k: int, length: int) -> np.ndarray:
        """Bytes 8k to 8k + 7 of the suffixes at `places`, zero from `length` on."""
        values = self.words[places + 8 * k].astype(np.uint64)
        over = 8 * (k + 1) - length
        return values >> np.uint64(8 * over) if over > 0 else values

    def classes(self, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(order, class): the suffixes sorted by their first `length` bytes, equal ones in one class.

        Multikey quicksort: only suffixes that are equal so far are sorted by their next word.
        """
        order = np.arange(len(places))
        group = np.zeros(len(places), np.int64)
        open_places = np.arange(len(places))
        for k in range(-(-length // 8)):
            if len(open_places) == 0:
                break
            values = self.word(places[order[open_places]], k, length)
            sort = np.lexsort((values, group[open_places])) if k else np.argsort(values)
            order[open_places] = order[open_places][sort]
            values = values[sort]
            groups = group[open_places]
            new = np.ones(len(values), bool)
            new[1:] = (values[1:] != values[:-1]) | (groups[1:] != groups[:-1])
            firsts = np.flatnonzero(new)
            sizes = np.diff(np.append(firsts, len(new)))
            group[open_places] = np.repeat(open_places[firsts], sizes)
            open_places = open_places[np.repeat(sizes > 1, sizes)]
        return order, group

    def prefix_classes(self, places: np.ndarray, shortest: int, longest: int) -> np.ndarray:
        """For each length from `shortest` to `longest`, the class of every suffix by its first bytes, numbered in their order.

        Suffixes that begin alike are neighbours once sorted, so one sort serves all lengths.
        """
        order, _ = self.classes(places, longest)
        shared = np.zeros(len(order), np.int64)  # bytes in common with the suffix before
        alike = np.arange(1, len(order))
        for k in range(-(-longest // 8)):
            differ = self.word(places[order[alike]], k, longest) ^ self.word(places[order[alike - 1]], k, longest)
            shared[alike] += min(8, longest - 8 * k) - np.searchsorted(_BYTE_VALUES, differ, side="right")
            alike = alike[differ == 0]
        found = np.empty((longest - shortest + 1, len(order)), np.int32)
        for n, row in enumerate(found, shortest):
            row[order] = np.cumsum(np.concatenate([[False], shared[1:] < n]))
        return found


def _lead_parts(data: bytes, base: np.ndarray, leads: np.ndarray, counts: np.ndarray, half: int, width: int):
    """(row, first, stop, place): the strings `first` to `stop` of a run and the place of their first lead.

    That is one part for a run, except in text that repeats itself within a few bytes.
    """
    parts = np.stack([np.arange(len(counts)), np.zeros(len(counts), np.int64), np.minimum(counts, leads + 1), base + leads])
    more = []
    for k in np.flatnonzero(counts > leads + 1).tolist():
        begin, count, place = int(base[k]), int(counts[k]), int(base[k] + leads[k])
        lead = data[place:place + half]
        while (first := place + 1 - begin) < count:
            place = data.find(lead, place + 1, begin + first + width - 1 + half)
            if place < 0:  # another text with the hash of the lead
                place = begin + first
            more.append((k, first, min(count, place + 1 - begin), place))
    if more:
        parts = np.concatenate([parts, np.array(more).T], axis=1)
        parts = parts[:, np.argsort(parts[0], kind="stable")]
    return parts


def _compare_bucket(length: int):
    """Decides the strings of one bucket; those of its first and last lead are passed on if no document before has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            decided = batch.column("piece").is_null()
            yield _whole_runs(batch.filter(decided))
            parts.append(batch.filter(pc.invert(decided)))
        if not sum(map(len, parts)):
            return
        table = pa.concat_batches(parts)
        docs, pieces = table.column("doc_id").to_numpy(), table.column("piece").to_numpy(zero_copy_only=False)
        copied = _Met().earlier(np.fromiter(map(hash, pieces), np.int64, len(pieces)).view(np.uint64), docs)
        yield _whole_runs(table.filter(pa.array(copied)))

        docs, keys, starts, stops, leads = (table.column(c).to_numpy()[~copied] for c in ("doc_id", "text_key", "start", "stop", "lead"))
        data = b"".join(pieces[~copied])
        counts = stops - starts - length + 1
        base = np.cumsum(stops - starts) - (stops - starts)
        half = length // 2
        rows, firsts, ends, places = _lead_parts(data, base, leads, counts, half, length - half + 1)
        after = _Suffixes(data + bytes(length)).prefix_classes(places, half, length)
        before = _Suffixes(data[::-1] + bytes(length)).prefix_classes(len(data) - places, 0, length - half)

        # Equal strings have their lead at the same place, and the same bytes before it and from it on.
        sizes = ends - firsts
        part = np.repeat(np.arange(len(sizes)), sizes)
        row = rows[part]
        nth = np.arange(len(part)) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)
        ahead = places[part] - base[row] - nth
        string = (ahead * len(sizes) + after[length - half - ahead, part]) * len(sizes) + before[ahead, part]
        order = np.argsort(string)
        string, doc = string[order], docs[row[order]]
        new = np.flatnonzero(np.concatenate([[True], string[1:] != string[:-1]]))
        smallest = np.repeat(np.minimum.reduceat(doc, new), np.diff(np.append(new, len(string))))
        gone = np.zeros(len(row), bool)
        gone[order] = doc > smallest

        hit = np.flatnonzero(gone)
        if len(hit):
            new = np.ones(len(hit), bool)
            new[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(hit)) - 1
            at = row[hit[first]]
            yield _found(docs[at], keys[at], starts[at] + nth[hit[first]], starts[at] + nth[hit[last]] + length,
                         pa.nulls(len(at), pa.binary()))
        edge = (after[0] == 0) | (after[0] == after[0].max())
        unsure = np.flatnonzero(~gone & edge[part])
        for some in np.array_split(unsure, -(-len(unsure) // 100_000)) if len(unsure) else ():
            at = row[some]
            strings = pa.array([data[p:p + length] for p in (base[at] + nth[some]).tolist()], pa.binary())
            yield _found(docs[at], keys[at], starts[at] + nth[some], starts[at] + nth[some] + length, strings)

    return run


def _whole_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Runs of which an earlier document has every string."""
    return _found(*(runs.column(c) for c in ("doc_id", "text_key", "start", "stop")), pa.nulls(runs.num_rows, pa.binary()))


def _found(docs, keys, starts, stops, strings) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(keys, pa.int32()), pa.array(starts, pa.int64()),
                                       pa.array(stops, pa.int64()), strings], ["doc_id", "text_key", "start", "stop", "string"])


def repeated_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, text_key, start, stop) of the byte spans that earlier documents hold; spans may overlap.

    `documents` has doc_id, text and text_key, an int that tells apart texts with one doc_id.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, (size // (16 << 20)).bit_length())
    packed = documents.select("doc_id", "text").mapInArrow(_lead_hashes(length, 64 - bits), "slice int, hashes binary")
    repeated = stored(packed.groupBy("slice").applyInArrow(_repeated_hashes, "hash int"), "repeated-leads")
    bitmap = spark.sparkContext.broadcast(hash_filter(repeated, "hash"))
    runs = documents.mapInArrow(_suffix_runs(bitmap, length), "doc_id long, text_key int, start long, stop long, lead int, piece binary")
    buckets = runs.repartitionByRange(1 + size // _BUCKET,
                                      F.expr(f"substring(piece, lead + 1, {length // 2})"), "doc_id")
    found = stored(buckets.mapInArrow(_compare_bucket(length), _FOUND), "suffix-spans")
    unsure = found.where("string IS NOT NULL")
    shared = (unsure.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("string", "first"))
    across = unsure.join(shared, "string").where("doc_id > first")
    columns = ("doc_id", "text_key", "start", "stop")
    return found.where("string IS NULL").select(*columns).unionAll(across.select(*columns))


def remove_repeated_strings(documents: DataFrame, length: int = 50) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans and kept, the bytes that are left.

    A byte of the UTF-8 text goes if a string of `length` bytes that covers it also starts in a
    document with a smaller doc_id. All strings are judged on the input, and none crosses
    documents. Null texts are empty. Rows with a null doc_id neither lose bytes nor take any
    from others, and rows that share a doc_id don't take from each other.
    """
    documents = documents.select("doc_id", "text", F.hash("text").alias("text_key"))
    spans = stored(repeated_spans(documents.where("doc_id IS NOT NULL"), length).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans")), "document-spans")
    bitmap = documents.sparkSession.sparkContext.broadcast(hash_filter(spans, "doc_id"))

    def maybe_cut(batch: pa.RecordBatch) -> np.ndarray:
        ids = batch.column("doc_id")
        return in_filter(bitmap.value, ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)) & ids.is_valid().to_numpy(zero_copy_only=False)

    def with_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(maybe_cut(batch)))

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _cut(iter([batch.filter(pa.array(~maybe_cut(batch)))]))

    judged = documents.mapInArrow(with_spans, "doc_id long, text string, text_key int").join(spans, ["doc_id", "text_key"], "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return judged.select("doc_id", "text", "spans").mapInArrow(_cut, schema).unionAll(
        documents.select("doc_id", "text").mapInArrow(untouched, schema))


def _merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs covered by the spans."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(stops[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, size=1 << 22):
        data, bounds = text_buffers(block.column("text"))
        spans = block.column("spans") if "spans" in block.schema.names else pa.nulls(block.num_rows)
        removed, runs, kept = [], [], []
        for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if not spans[k].is_valid:
                removed.append(0), runs.append(0), kept.append(data[a:b].tobytes())
                continue
            starts, stops = _merged(*(spans[k].values.field(c).to_numpy() for c in ("start", "stop")))
            removed.append(int((stops - starts).sum()))
            runs.append(len(starts))
            edges = zip([0, *stops.tolist()], [*starts.tolist(), b - a], strict=True)
            kept.append(b"".join(data[a + i:a + j].tobytes() for i, j in edges))
        yield pa.RecordBatch.from_arrays(
            [block.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
