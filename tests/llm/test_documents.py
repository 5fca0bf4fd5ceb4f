"""Near-duplicates, packing, sharding and decontamination against plain versions on small rows."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest

from lodestar.llm import decontamination, near_dedup, packing, sharding
from lodestar.llm.jobs import load_tokenizer

SCHEMA = "doc_id long, text string, component string"


def _rows():
    """Texts with copies, near copies, repeated rows and ids, and nothing at all."""
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(12):
        text = [rnd.choice(words) for _ in range(rnd.choice([1, 2, 40, 120, 300]))]
        for _ in range(5):
            copy = list(text)
            for _ in range(rnd.choice([0, 0, 1, 2, 5])):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            rows.append((len(rows) * 7 % 61, " ".join(copy).upper() if base % 3 else "\n".join(copy), "x"))
    long = " ".join(rnd.choice(words) for _ in range(30_000))
    return [*rows, (100, None, "x"), (101, "", "x"), (102, " \n", "x"), (103, long, "x"), (104, long + " end", "x"), rows[0], (105, " ß É", None)]


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def _components(rows, width, percent):
    sets = [_shingles(t, width) for _, t, _ in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
            parent[find(i)] = find(j)
    smallest = {}
    for i, (doc_id, _, _) in enumerate(rows):
        smallest[find(i)] = min(smallest.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), smallest[find(i)], doc_id == smallest[find(i)]) for i, (doc_id, _, _) in enumerate(rows))


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, width, percent):
    rows = _rows()
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), width, percent)
    assert sorted(tuple(r) for r in found.collect()) == _components(rows, width, percent)


def test_crowded_regions_and_clusters_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "REGION", 8)
    rnd = random.Random(5)
    text = [f"v{i}" for i in range(200)]
    rows = []
    for i in range(60):
        copy = list(text)
        copy[rnd.randrange(200)] = f"new{i}"
        rows.append((i, " ".join(copy), "x"))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 85)
    assert sorted(tuple(r) for r in found.collect()) == _components(rows, 3, 85)


def test_edits_linked_only_through_their_original_stay_one_group(spark):
    # Made-up texts: each edit is 0.9 similar to the original, but only about 0.8 to the others.
    rng = random.Random(5)
    original = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(original), "x")]
    for n in range(1, 1501):
        words = list(original)
        for i in rng.sample(range(200), 10):
            words[i] = f"e{n}x{i}"
        rows.append((n, " ".join(words), "x"))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 1, 85).collect()
    assert len(found) == 1501 and {r["component_id"] for r in found} == {0}


def test_one_document_of_each_group_stays(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = near_dedup.keep_one_of_each(docs, 5, 80)
    assert kept.columns == docs.columns
    want = {(r[0], t) for r, (_, t, _) in zip(_components(rows, 5, 80), sorted(rows, key=lambda r: r[0]), strict=True) if r[3]}
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in want}


def test_texts_under_one_id_are_dropped_one_by_one(spark):
    first, own, near = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    # Made-up texts: id 5 copies document 3, stands for document 9, and has two versions of one text.
    rows = [(3, first, "x"), (5, first, "x"), (5, own, "x"), (9, own + " end", "x"), (5, near, "x"), (5, near + " end", "x")]
    kept = sorted((r["doc_id"], r["text"][0]) for r in near_dedup.keep_one_of_each(spark.createDataFrame(rows, SCHEMA), 5, 80).collect())
    assert kept == [(3, "a"), (5, "b"), (5, "c")]


def test_packing_is_an_exact_round_trip(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA).repartition(5)
    pieces = packing.cut_pieces(packing.tokenize(docs, load_tokenizer()), length=64)
    rows = pieces.collect()
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted((i, tuple(encoder.encode(t or "", add_special_tokens=False).ids + [0])) for i, t, _ in _rows())
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    row_of_tokens = np.frombuffer(b"".join(r.ids for r in rows), "<u4")
    got, at = [], 0
    for r in rows:
        assert (r.sequence_id * 64 + r.offset, r.length) == (at, len(r.ids) // 4)
        if r.start == 0:
            got.append((r.doc_id, tuple(row_of_tokens[at : at + r.doc_tokens].tolist())))
        at += r.length
    assert sorted(got) == want
    sequences = packing.join_pieces(pieces).orderBy("sequence_id").collect()
    assert [t for s in sequences for t in s.token_ids] == row_of_tokens.tolist()
    assert all(len(s.token_ids) == 64 for s in sequences[:-1])


def test_shards_are_even_whole_and_keep_copies_together(spark):
    rnd = random.Random(1)
    rows = [(i, "é" * rnd.randrange(200), "x") for i in range(3000)] + [(5000, None, "x")]
    found = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(7), shards=4).toPandas()
    want = sorted((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert sorted(zip(found.doc_id, found["size"], found.text_crc32, strict=True)) == want
    sizes = found.groupby("shard")["size"].sum()
    assert list(sizes.index) == [0, 1, 2, 3]
    assert sizes.max() - sizes.min() < 0.05 * sizes.mean()
    for _, part in found.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))


def test_decontamination_finds_reordered_passages(spark):
    rnd = random.Random(2)
    words = [f"t{i}" for i in range(3000)]
    item = [rnd.choice(words) for _ in range(40)]
    filler = lambda n: [rnd.choice(words) for _ in range(n)]
    docs = [
        (1, " ".join(filler(50) + item + filler(50)), "copy"),
        (2, ", ".join(w.upper() for w in filler(9) + item[20:] + filler(9) + item[:20]), "reordered"),
        (3, " ".join(filler(300)), "clean"),
        (4, " ".join(item[:12] + filler(100)), "a small part"),
        (5, None, ""),
        (6, "", ""),
        (7, " ".join(item * 3), "repeated"),
    ]
    docs = spark.createDataFrame(docs, SCHEMA)
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, None), (12, ""), (13, " ".join(filler(30)))], "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.covered, r.item_words) for r in found) == [(1, 10, 40, 40), (2, 10, 40, 40), (7, 10, 40, 40)]
    assert {r.doc_id: r.tiles for r in found}[2] == 2
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_dedup.near_duplicates(docs).count() == 0
    assert packing.cut_pieces(packing.tokenize(docs, load_tokenizer())).count() == 0
    assert sharding.assign_shards(docs).count() == 0
    assert decontamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
