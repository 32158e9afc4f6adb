"""Removal of repeated byte strings against a plain dictionary of all strings."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tillpoint.llm.suffix_dedup import (_compare_bucket, _lead_hashes, _repeated_hashes, _runs, _suffix_runs, _Suffixes,
                                        remove_repeated_strings)

SCHEMA = "text string, doc_id long, start string, spans int"


def prose(seed: int, n: int) -> str:
    """Made-up words, so that texts of different seeds share next to nothing."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abdeiklmnorstué"), rng.integers(2, 9))) for _ in range(n))


def plain(rows, length):
    """Looks every string up among those of all documents."""
    first = {}
    for text, doc_id, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            s = data[i:i + length]
            first[s] = min(first.get(s, doc_id), doc_id)
    out = []
    for text, doc_id, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1 if doc_id is not None else 0):
            if first[data[i:i + length]] < doc_id:
                gone[i:i + length] = True
        gone = gone[:-1]
        runs = sum(1 for i in range(len(gone)) if gone[i] and (i == 0 or not gone[i - 1]))
        out.append((doc_id, len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone])))
    return out


@pytest.mark.parametrize("length", [50, 21])
def test_removes_what_earlier_documents_hold(spark, length):
    base, shared = prose(1, 300), prose(2, 14)
    near = base[:700] + "X" + base[701:]
    rows = [(base, 5), (near, 9), (near, 7), (base, 12), (None, 1), ("", 2), ("short", 3), ("short", 4), (base, None), (None, None),
            ("ab" * 400, 20), ("ab" * 90 + "c", 21), ("z" * length, 22), ("z" * length, 23), ("z" * (length - 1), 24),
            (prose(3, 4000) + shared, 30), (shared + prose(4, 40), 31), (base[100:100 + length], 33),
            (prose(5, 50), 34), (prose(6, 50) + base[:120], 34), (prose(5, 50), 35), (prose(5, 50), 34)]
    rows += [(prose(100 + i, 12) + shared + prose(200 + i, 12), 100 + i) for i in range(60)]
    frame = spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA).repartition(5)
    found = remove_repeated_strings(frame, length).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found), key=key) == sorted(plain(rows, length), key=key)


def test_a_lead_spread_over_many_buckets(spark, monkeypatch):
    """One line that all documents hold, with many small buckets."""
    monkeypatch.setattr("tillpoint.llm.suffix_dedup._BUCKET", 400)
    line = prose(1, 11)
    rows = [(prose(10 + i // 3, 6) + line + prose(50 + i % 4, 6), i) for i in range(50)]
    found = remove_repeated_strings(spark.createDataFrame([(*r, "s", 1) for r in rows], SCHEMA)).collect()
    assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found) == sorted(plain(rows, 50))


def test_runs_cover_every_string_once(monkeypatch):
    texts = [prose(i, n) for i, n in enumerate((60, 3, 1, 200, 40))] + ["q" * 500, "", None]
    for segment in (1 << 18, 97):
        monkeypatch.setattr("tillpoint.llm.suffix_dedup._SEGMENT", segment)
        covered = [r.begin + s + i for r in _runs(pa.array(texts), 50) for s, n in zip(r.starts, r.counts) for i in range(n)]
        sizes = [len((t or "").encode()) for t in texts]
        begins = np.cumsum([0, *sizes])
        assert covered == [b + i for b, n in zip(begins, sizes) for i in range(n - 49)]


def test_no_documents(spark):
    assert remove_repeated_strings(spark.createDataFrame([], SCHEMA)).collect() == []


def test_suffixes_are_sorted_as_bytes():
    data = bytes(np.random.default_rng(3).integers(0, 3, 3000, dtype=np.uint8)) + bytes(30)
    places = np.random.default_rng(4).permutation(3000)
    order, group = _Suffixes(data).classes(places, 11)
    strings = [data[p:p + 11] for p in places[order]]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == (group[1:] == group[:-1]).tolist()


def test_repeated_leads_are_found_from_four_bytes_each():
    repeated = "".join(f"passage {n} of the made-up text, " for n in range(40))
    texts = pa.array([repeated + "first", "second " + repeated])
    rows = pa.RecordBatch.from_arrays([pa.array([1, 2]), texts], ["doc_id", "text"])
    packed = pa.Table.from_batches(_lead_hashes(50, 60)(iter([rows])))
    leads = np.concatenate([runs.leads for runs in _runs(texts, 50)])
    values, counts = np.unique(leads, return_counts=True)
    assert pc.sum(pc.binary_length(packed["hashes"])).as_py() <= 4 * np.minimum(counts, 2).sum()
    found = np.concatenate([_repeated_hashes(packed.filter(pc.equal(packed["slice"], s)))["hash"].to_numpy()
                            for s in packed["slice"].unique()])
    both = np.intersect1d(*(np.concatenate([runs.leads for runs in _runs(texts[k:k + 1], 50)]) for k in (0, 1)))
    assert len(both) > 20 and set(both.astype(np.uint32)) <= set(found.view(np.uint32))


def compared(rows, length=50):
    """The strings that one bucket with all runs of the texts finds in earlier documents, as (doc_id, start)."""
    batches = [pa.RecordBatch.from_arrays([pa.array([n]), pa.array([text]), pa.array([0], pa.int32())], ["doc_id", "text", "text_key"])
               for text, n in rows]
    every_lead = SimpleNamespace(value=np.full(1, -1, np.int64).view(np.uint64))
    runs = [r for batch in batches for r in _suffix_runs(every_lead, length)(iter([batch]))]
    spans = pa.Table.from_batches(list(_compare_bucket(length)(iter(runs)))).to_pylist()
    return len(pa.Table.from_batches(runs)), {(s["doc_id"], i) for s in spans if s["string"] is None
                                              for i in range(s["start"], s["stop"] - length + 1)}


def repeated(rows, length=50):
    first = {}
    for text, n in rows:
        for i in range(len(text.encode()) - length + 1):
            s = text.encode()[i:i + length]
            first[s] = min(first.get(s, n), n)
    return {(n, i) for text, n in rows for i in range(len(text.encode()) - length + 1) if first[text.encode()[i:i + length]] < n}


def test_a_bucket_sorts_leads_not_strings(monkeypatch):
    sorted_places = []
    classes = _Suffixes.classes
    monkeypatch.setattr(_Suffixes, "classes", lambda self, places, n: sorted_places.append(len(places)) or classes(self, places, n))
    base = prose(1, 300)
    rows = [(base, 3), (base[:900] + "X" + base[901:], 1), (base[400:], 2)]
    runs, found = compared(rows)
    assert found == repeated(rows) and len(found) > 1500
    assert sum(sorted_places) <= 2 * runs


def test_text_that_repeats_itself_within_a_string():
    rng = np.random.default_rng(8)
    rows = []
    for n in rng.permutation(40).tolist():
        period = "".join(rng.choice(list("ab\0"), rng.integers(1, 5)))
        rows.append((prose(n % 3, 3) + period * int(rng.integers(10, 90)) + prose(n % 4, 12), n))
    for length in (50, 21):
        assert compared(rows, length)[1] == repeated(rows, length)
