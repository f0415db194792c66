"""The deduplication operators against brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash

from paddock.llm import line_runs, repeated_bytes, repeated_passages, simhash
from paddock.llm.components import connected_components


def groups_of(nodes, linked):
    """Nodes with the least node each can reach."""
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def covered(seq, length, repeated):
    out = [False] * len(seq)
    for i in range(len(seq) - length + 1):
        if repeated(seq[i : i + length]):
            out[i : i + length] = [True] * length
    return out


def first_seen():
    seen = set()
    return lambda window: window in seen or seen.add(window)


def test_components_of_a_chain_a_hub_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()
    plain = [e for e in edges if None not in e and e[0] != e[1]]
    assert dict(map(tuple, got)) == groups_of({n for e in plain for n in e}, plain)
    assert len(got) == len({r.node for r in got})


def brute_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, no_docs, texts):
    prints = {i: brute_fingerprint(t) for i, t in texts.items()}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    least = groups_of(prints, near)
    assert got == {i: (prints[i], least[i]) for i in texts}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(least.values())
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_row_of_a_group_stays_with_repeated_and_missing_ids(spark):
    # Made-up texts: one and two are near to nothing else.
    one, two = (" ".join(f"{w}{i}" for i in range(60)) for w in ("one", "two"))
    rows = [(1, one, "a"), (1, one, "b"), (2, one, "c"), (2, two, "d"), (None, two, "e"), (None, None, "f"), (None, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (1, one), (2, two)]


@pytest.mark.parametrize("bucket", [8, 1024])
def test_links_do_not_depend_on_the_bucket_bound(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = np.random.default_rng(2)
    values = {0, (1 << 64) - 1}
    for hub in map(int, rng.integers(0, 1 << 63, 4)):
        values |= {hub} | {hub ^ sum(1 << int(b) for b in set(rng.integers(0, 64, 1 + i % 5))) for i in range(12)}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint bigint"), 3)
    got = groups_of(signed.values(), [tuple(r) for r in links.collect()])
    near = [(signed[a], signed[b]) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    assert got == groups_of(signed.values(), near)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 1 << 10, 150).astype(np.uint64)
    ends = np.where(np.arange(150) < 70, 70, 150)
    found = set(zip(*(x.tolist() for x in simhash.near_pairs(values, ends, radius)), strict=True))
    every = {(i, j) for i in range(150) for j in range(i + 1, ends[i]) if int(values[i] ^ values[j]).bit_count() <= radius}
    assert found == every


@pytest.mark.parametrize("min_words", [20, 1000])
@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_line_runs(docs, no_docs, texts, min_lines, min_words):
    seen, seen_line, expected = first_seen(), first_seen(), {}
    for i, text in texts.items():
        lines = text.split("\n")
        filled = [k for k, x in enumerate(lines) if x.encode().split()]
        gone = covered(tuple(lines[k] for k in filled), min_lines, seen)
        gone = [seen_line(lines[k]) and len(lines[k].encode().split()) >= min_words or g for k, g in zip(filled, gone, strict=True)]
        drop = {k for k, g in zip(filled, gone, strict=True) if g}
        expected[i] = len(filled), len(drop), "\n".join(x for k, x in enumerate(lines) if k not in drop)
    got = line_runs.without_repeated_runs(docs, min_lines, min_words=min_words)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text or "") for r in got.collect()} == expected
    assert line_runs.without_repeated_runs(no_docs, min_lines).count() == 0


def test_a_long_line_is_a_run_by_itself(spark):
    # Made-up texts: a passage on one line between different neighbours, and short lines that recur.
    passage, short, solid = " ".join(f"w{i}" for i in range(20)), " ".join(f"w{i}" for i in range(19)), "日本語" * 14
    texts = [f"a\n{passage}\nb", f"c\n{passage}\nd", passage, f"e\n{short}\n{solid}", f"{short}\nf", f"g\n{solid}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_runs.without_repeated_runs(docs).collect()}
    assert got == {0: texts[0], 1: "c\nd", 2: "", 3: texts[3], 4: texts[4], 5: "g"}


@pytest.mark.parametrize("group_rows", [2, repeated_passages.GROUP_ROWS])
def test_repeated_passages(docs, no_docs, texts, monkeypatch, group_rows):
    monkeypatch.setattr(repeated_passages, "GROUP_ROWS", group_rows)
    for length in (20, 4):
        seen, expected = first_seen(), {}
        for i, text in texts.items():
            words = tuple(text.encode().split())
            gone = covered(words, length, seen)
            kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g).decode()
            expected[i] = kept, len(words), sum(gone)
        got = repeated_passages.without_repeated_passages(docs, length).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert repeated_passages.without_repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize("group_bytes", [2000, repeated_bytes.GROUP_BYTES])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_bytes(docs, no_docs, texts, monkeypatch, group_bytes, keep_first):
    monkeypatch.setattr(repeated_bytes, "GROUP_BYTES", group_bytes)
    raw = {i: t.encode() for i, t in texts.items()}
    counts = Counter(t[i : i + 200] for t in raw.values() for i in range(len(t) - 199))
    repeated, expected = first_seen() if keep_first else lambda w: counts[w] > 1, {}
    for i, text in raw.items():
        gone = covered(text, 200, repeated)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        expected[i] = bytes(b for b, g in zip(text, gone, strict=True) if not g), len(text), sum(gone), spans
    got = repeated_bytes.without_repeated_bytes(docs, 200, keep_first).collect()
    assert {r.doc_id: (bytes(r.kept_bytes), *tuple(r)[2:]) for r in got} == expected
    assert repeated_bytes.without_repeated_bytes(no_docs).count() == 0
