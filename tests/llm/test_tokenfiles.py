"""Token files give back, document by document, what the tokenizer makes of the whole texts."""

import os
import zlib

import numpy as np
import pytest

from bankwright.llm import tokenfiles

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def encoded(name, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, tokenfiles.END] for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip(spark, scratch_dir, odd_docs, texts, name, monkeypatch):
    monkeypatch.setattr(tokenfiles, "FILE_BYTES", 100_000)
    rows = [(d + 100, t) for d, t in texts] + [(r.doc_id, r.text) for r in odd_docs.collect()]
    path = f"{scratch_dir}/tokens"
    tokenfiles.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), path, f"{FOLDER}/{name}")
    read = tokenfiles.read_tokens(spark, path)
    got = {r.doc_id: r for r in read.collect()}
    rows.sort()
    start = 0
    for (doc, _), ids in zip(rows, encoded(name, [t for _, t in rows]), strict=True):
        assert got[doc].ids == ids
        assert got[doc].start == start
        start += len(ids)
    sums = {r.doc_id: r for r in tokenfiles.with_checksums(read).collect()}
    assert sums[5].ids_crc32 == zlib.crc32(np.array(got[5].ids, "<u4").tobytes())
    assert sums[0].n_tokens == 1
    assert [r.doc_id for r in read.where("doc_id = 107").collect()] == [107]


def test_worker_forgets_and_learns_again(monkeypatch):
    monkeypatch.setattr(tokenfiles, "REMEMBERED", 12)
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = tokenfiles.WordEncoder(file.read())
    texts = ["a b c d e f", "g h i j k l m", "a g <|endoftext|> n't 'sx", "\x01 a\x1cb"]
    for t in texts * 2:
        assert [*encoder.encode(t).tolist(), tokenfiles.END] == encoded("word_bpe_49k.json", [t])[0]


def test_words_from_pieces_equal_whole_texts():
    # Made-up mixtures of letters, signs and control characters that Unicode treats in special ways.
    signs = "aZé'ıİŉßǅΣσςẞ0٣²\u0301\xad_x\x7f\x85\xa0 \x1c\n<|>ªº½S'llͅŁĿȺ"
    pick = np.random.default_rng(7)
    texts = ["".join(pick.choice(list(signs), n)) for n in pick.integers(0, 30, 3000)]
    latin = [chr(c) for c in range(256)] + list("aBé'st. ") * 20
    texts += ["".join(pick.choice(latin, n)) for n in pick.integers(0, 30, 3000)] + ["a<|EndOfText|>", "é<|endoftext|>."]
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        encoder = tokenfiles.WordEncoder(file.read(), 500)
    assert [[*ids.tolist(), tokenfiles.END] for ids in map(encoder.encode, texts)] == encoded("word_bpe_49k.json", texts)


def test_no_documents(spark, scratch_dir, no_docs):
    tokenfiles.write_tokens(no_docs, f"{scratch_dir}/none", f"{FOLDER}/word_bpe_49k.json")
    assert tokenfiles.read_tokens(spark, f"{scratch_dir}/none").count() == 0
