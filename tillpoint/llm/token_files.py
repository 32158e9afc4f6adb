"""Token ids in files of directly addressable codes.

Documents are tokenized in ascending id order and written to one binary file per range of
ids. An id is cut into 8-bit chunks. The lowest chunks of all tokens form level 0; a bitmap
marks the tokens that go on at the next level, which holds only those; the last level needs
none. A directory of bit counts turns a token's place at one level into its place at the next, so any token can be
read by a few small reads, without decoding what stands before it.

File layout, little-endian: the magic bytes, an int64 header (documents, tokens, levels),
then the sections in order, each after its int64 length: document ids, their null flags,
first token of each document and the end, and per level chunks, bitmap and directory.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.storage import shared_folder, stored
from tillpoint.llm.words import blocks

MAGIC = b"DACTOKS1"
_RANK_BYTES = 64  # one directory entry for this many bitmap bytes


class PieceEncoder:
    """Encodes texts piece by piece, remembering pieces it has seen.

    A byte-level tokenizer never joins characters across a single space or line break that
    stands between two others, nor across the end of a word before a punctuation mark, so such
    texts can be cut there and the frequent pieces looked up. Texts with any other white space
    or with special tokens go to the tokenizer whole.
    """

    _REMEMBERED = 1_000_000  # pieces, about 200 MB
    _AT_ONCE = 8_192  # pieces given to the tokenizer, which takes far more memory than their ids
    _IN_LINE = 32  # pieces that the tokenizer gets as one text
    # NUL, which marks pieces without white space before them, and white space other than one space or line break between two characters.
    _UNCUT = (r"[\x00\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
              r"|[ \n][ \n]|\A[ \n]|[ \n]\z")
    _WORD_END = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-/:-@\[-`{-~])"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([self._UNCUT, *special])
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # a byte-level token has a character for each byte
        self.n_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces. They follow a space, but for those marked by NUL and those of new lines.

        Where pieces begin with white space, the tokenizer gets several in a line, whose ids are cut where the pieces end.
        """
        bare = [p[1:] for p in pieces if p[0] == "\x00"]
        spaced = [p if p[0] == "\n" else " " + p for p in pieces if p[0] != "\x00"]
        ids = b"".join(self._encode_whole(["".join(spaced[k:k + self._IN_LINE]) for k in range(0, len(spaced), self._IN_LINE)]))
        token_ends = np.cumsum(self.n_bytes[np.frombuffer(ids, "<u4")])
        piece_ends = np.cumsum([len(p.encode()) for p in spaced])
        cuts = (4 * np.searchsorted(token_ends, piece_ends, side="right")).tolist()
        bare_ids, spaced_ids = iter(self._encode_whole(bare)), (ids[a:b] for a, b in pairwise([0, *cuts]))
        return [next(bare_ids if p[0] == "\x00" else spaced_ids) for p in pieces]

    def _encode_cut(self, texts: pa.Array) -> list[bytes]:
        """The ids of texts that can be cut at every space, line break and word end."""
        mark, nothing = pa.scalar("\x00", texts.type), pa.scalar("", texts.type)
        texts = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " \n"), self._WORD_END, "\\1 \x00\\2")
        cut = pc.split_pattern(pc.binary_join_element_wise(mark, texts, nothing), " ")
        pieces = cut.flatten().dictionary_encode()
        names = pieces.dictionary.to_pylist()
        new = [p for p in names if p not in self.known]
        for k in range(0, len(new), self._AT_ONCE):
            part = new[k:k + self._AT_ONCE]
            self.known.update(zip(part, self._encode(part), strict=True))
        ids = np.array([self.known[p] for p in names], object)[pieces.indices.to_numpy()].tolist()
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())]).tolist()
        return [b"".join(ids[a:b]) for a, b in pairwise(bounds)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        if len(self.known) > self._REMEMBERED:
            self.known.clear()
        texts = pa.array([t or "" for t in texts], pa.large_string())
        whole = pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False)
        filled = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
        out = np.full(len(texts), b"", object)
        for places, encode in ((whole, lambda t: self._encode_whole(t.to_pylist())), (filled & ~whole, self._encode_cut)):
            if places.any():
                out[places] = encode(texts.filter(pa.array(places)))
        return out.tolist()


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """One encoder per Python worker, shared by its tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def pack_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(chunks, continuation flags) per level."""
    levels = []
    while True:
        more = ids > 0xFF
        levels.append(((ids & 0xFF).astype(np.uint8), more))
        if not more.any():
            return levels
        ids = ids[more] >> 8


def _directory(bitmap: np.ndarray) -> np.ndarray:
    counts = np.add.reduceat(np.bitwise_count(bitmap).astype(np.int64), np.arange(0, len(bitmap), _RANK_BYTES))
    return np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u4")


def file_bytes(doc_ids: list[int | None], starts: np.ndarray, parts: list[list[tuple]]) -> bytes:
    """A whole file from the packed levels of its runs of tokens."""
    depth = max([len(p) for p in parts], default=1)
    out = [MAGIC, np.array([len(doc_ids), starts[-1], depth], "<i8").tobytes()]
    sections = [np.array([i or 0 for i in doc_ids], "<i8"), np.array([i is None for i in doc_ids], np.uint8), starts.astype("<i8")]
    for k in range(depth):
        chunks = [p[k][0] for p in parts if len(p) > k]
        more = [p[k][1] for p in parts if len(p) > k] if k < depth - 1 else []
        bitmap = np.packbits(np.concatenate(more or [np.zeros(0, bool)]), bitorder="little")
        sections += [np.concatenate(chunks or [np.zeros(0, np.uint8)]), bitmap,
                     _directory(bitmap) if len(bitmap) else np.zeros(0, "<u4")]
    for s in sections:
        out += [np.array([s.nbytes], "<i8").tobytes(), s.tobytes()]
    return b"".join(out)


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class TokenFile:
    """Random access to a token file through any seekable binary file object."""

    def __init__(self, source):
        self.source = source
        if source.read(8) != MAGIC:
            raise ValueError("not a token file")
        self.n_docs, self.n_tokens, self.depth = (int(x) for x in np.frombuffer(source.read(24), "<i8"))
        self.sections, at = [], 32
        for _ in range(3 + 3 * self.depth):
            source.seek(at)
            length = int(np.frombuffer(source.read(8), "<i8")[0])
            self.sections.append((at + 8, length))
            at += 8 + length

    def _read(self, section: int, start: int, length: int) -> bytes:
        self.source.seek(self.sections[section][0] + start)
        return self.source.read(length)

    def _all(self, section: int, kind: str) -> np.ndarray:
        return np.frombuffer(self._read(section, 0, self.sections[section][1]), kind)

    def documents(self) -> tuple[list[int | None], np.ndarray]:
        """The document ids and the first token of each, with the end."""
        ids = [None if null else int(i) for i, null in zip(self._all(0, "<i8"), self._all(1, np.uint8), strict=True)]
        return ids, self._all(2, "<i8")

    def token(self, place: int) -> int:
        """One token, by its place in the file."""
        if not 0 <= place < self.n_tokens:
            raise IndexError(place)
        value = 0
        for k in range(self.depth):
            chunks, bitmap, ranks = 3 + 3 * k, 4 + 3 * k, 5 + 3 * k
            value |= self._read(chunks, place, 1)[0] << (8 * k)
            if k == self.depth - 1:
                break
            entry = place // (8 * _RANK_BYTES)
            bits = np.frombuffer(self._read(bitmap, entry * _RANK_BYTES, place // 8 + 1 - entry * _RANK_BYTES), np.uint8)
            if not bits[-1] >> (place % 8) & 1:
                break
            before = int(np.bitwise_count(bits[:-1]).sum()) + int(bits[-1] & ((1 << place % 8) - 1)).bit_count()
            place = int(np.frombuffer(self._read(ranks, 4 * entry, 4), "<u4")[0]) + before
        return value

    def tokens(self) -> np.ndarray:
        """All tokens of the file."""
        ids, places = None, None
        for k in range(self.depth):
            chunks = self._all(3 + 3 * k, np.uint8)
            n_flags = len(chunks) if k < self.depth - 1 else 0
            more = np.unpackbits(self._all(4 + 3 * k, np.uint8), count=n_flags, bitorder="little").astype(bool)
            if ids is None:
                ids, places = chunks.astype("<u4"), np.flatnonzero(more)
            else:
                ids[places] |= chunks.astype("<u4") << np.uint32(8 * k)
                places = places[more]
        return ids


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """Writes the token files and returns their list: file, part, n_docs, n_tokens, start.

    Every text is followed by `end_id`; null and empty texts have that id alone. Documents
    are in ascending doc_id order, null ids first, and equal ids in the order of their texts'
    hashes. A file name is used by one task attempt only, and the list names the files of the
    attempts that succeeded, so lost executors leave at most unlisted files behind. `start`
    counts the tokens of all files before. The folder must be one that every executor reaches.
    """
    spark = documents.sparkSession
    folder = folder or shared_folder(spark, "token-files")
    ordered = (documents.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        ids, lengths, parts = [], [], []
        for block in blocks(batches):
            encoded = [e + end for e in encoder.encode(block.column("text").to_pylist())]
            ids += block.column("doc_id").to_pylist()
            lengths += [len(e) // 4 for e in encoded]
            parts.append(pack_levels(np.frombuffer(b"".join(encoded), "<u4")))
        if not ids:
            return
        starts = np.concatenate([[0], np.cumsum(lengths)])
        part = TaskContext.get().partitionId()
        system, base = open_path(folder)
        system.create_dir(base, recursive=True)
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.dac"
        with system.open_output_stream(f"{base}/{name}") as out:
            out.write(file_bytes(ids, starts, parts))
        yield pa.RecordBatch.from_pylist([{"file": f"{folder}/{name}", "part": part, "n_docs": len(ids), "n_tokens": int(starts[-1])}])

    files = stored(ordered.mapInArrow(write, "file string, part long, n_docs long, n_tokens long"), "token-file-list")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: doc_id, start, n_tokens and the crc32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_path(row["file"])
                with system.open_input_file(path) as source:
                    file = TokenFile(source)
                    ids, starts = file.documents()
                    view = memoryview(file.tokens()).cast("B")
                crcs = [zlib.crc32(view[4 * a:4 * b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts[:-1] + row["start"]), pa.array(np.diff(starts)), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("file", "start").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
