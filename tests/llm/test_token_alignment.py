"""Aligned tokenizers against a plain count of all links."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lodestar.llm import packing, token_alignment
from lodestar.llm.jobs import load_piece_model, load_tokenizer

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _plain(rows):
    """The same from the tokenizers' own pieces, one byte after the other."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    size = {i: len(t) for t, i in load_tokenizer().items()}
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    links, counts = [], Counter()
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, second.id_to_piece(b), strict=True)] if b else []
        if not text or b"".join(b_bytes) != b" " + text.encode():
            links.append((doc_id, 0, 0, [], ""))
            continue
        ends, at = {}, 0
        for k, piece in enumerate(b_bytes):
            at += len(piece)
            ends[at] = k
        groups, linked, at, i, j = [], [], 0, 0, 0
        for k, token in enumerate(a):
            at += size[token]
            if at in ends:
                groups.append(",".join(map(str, a[i : k + 1])) + "|" + ",".join(map(str, b[j : ends[at] + 1])))
                linked.append((token, b[ends[at]]))
                i, j = k + 1, ends[at] + 1
        counts.update(linked)
        links.append((doc_id, len(a), len(b), linked, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(d, n_a, n_b, len(x), len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), g) for d, n_a, n_b, x, g in links]


@pytest.mark.parametrize(("held", "fan_in"), [(2_000_000, 256), (300, 2)])
def test_alignment_matches_plain_count(spark, data_dir, monkeypatch, held, fan_in):
    monkeypatch.setattr(token_alignment, "RUN_LINKS", held)
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).select("doc_id", "text").limit(150)
    odd = ["", None, " ", "a▁b", "a\0b", "<s>x</s><|endoftext|>", "  two  blanks \n", "日本語 😀 ok", "ok", "ok", "x" * 50_000 + " " * 120_000 + "y"]
    rows = [*map(tuple, docs.collect()), *enumerate(odd), (3, "the same id"), (None, "no id")]
    given = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS part", "1 AS row")
    found = token_alignment.align_tokenizers(given.repartition(3), load_tokenizer(), load_piece_model(), fan_in)
    assert found.columns == COLUMNS
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(_plain(rows), key=repr)


def test_nothing_to_align(spark):
    for rows in ([], [("a", None)]):
        docs = spark.createDataFrame(rows, "doc_id string, text string")
        found = token_alignment.align_tokenizers(docs, load_tokenizer(), load_piece_model())
        assert [tuple(r) for r in found.collect()] == [(i, 0, 0, 0, 0, 0, 0, "") for i, _ in rows]


@pytest.mark.parametrize("text", ["a" + " " * 1_000_000 + "b", "\n" * 150_000, "x" + "\t " * 99_999 + "\n7" + " " * 100_001])
def test_long_blanks_are_tokenized_like_others(text):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = packing.word_encoding(load_tokenizer())
    assert packing.encode(encoding, text) == plain.encode(text, add_special_tokens=False).ids
