"""Aligned tokens against a plain version that compares all pairs of tokens."""

import hashlib
import os
from bisect import bisect_left
from collections import defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from matchday.llm import token_alignment
from matchday.llm.queries import aligned_tokens

#: Made up for the test: special tokens, the piece model's own space mark, odd spaces, control characters, long runs.
TEXTS = ["The players don't agree.", "<|endoftext|> </s>", "a▁b", "  two  spaces \n\n", "été 東京 🙂 ǅ", "\x00\x01", "", None, " ", "x" * 3000, " " * 250_000 + "x", "The players don't agree.", "don't " * 300]


def plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = token_alignment._byte_letters()

    def spelled(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows, docs = [], defaultdict(int)
    for text in texts:
        found = []
        for ids, spell in ((first.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in first.id_to_token(i))), (second.encode(text), spelled)) if text else ():
            ends, at = [], 0
            for i in ids:
                ends.append((at, at + len(spell(i)), i))
                at = ends[-1][1]
            found.append((ends, b"".join(map(spell, ids))))
        if not found or any(joined != f" {text}".encode() for _, joined in found):
            rows.append(([], [], [], []))
            continue
        a, b = found[0][0], found[1][0]
        common = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        members = [([], []) for _ in common]
        for which, side in enumerate((a, b)):
            for _, e, i in side:
                members[bisect_left(common, e)][which].append(str(i))
        groups = ["|".join(map(",".join, m)) for m in members]
        links, low = [], 0
        for s, e, i in a:
            while b[low][1] <= s:
                low += 1
            at = low
            while at < len(b) and b[at][0] < e:
                links.append((i, b[at][2]))
                at += 1
        rows.append((a, b, groups, links))
        for pair in set(links):
            docs[pair] += 1
    most = defaultdict(int)
    for (i, _), n in docs.items():
        most[i] = max(most[i], n)
    return [(len(a), len(b), len(g), len(links), sum(docs[x] == most[x[0]] for x in links), sum(docs[x] for x in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for a, b, g, links in rows]


@pytest.mark.parametrize("frequent", [1_000_000, 5])
def test_alignment_of_odd_texts(spark, tmp_path, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_LINKS", frequent)
    ids = [*range(len(TEXTS) - 2), 0, None]  # a repeated and a missing id
    spark.createDataFrame([("x", *row) for row in zip(ids, TEXTS, strict=True)], "groups string, doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = [tuple(r) for r in aligned_tokens(spark, str(tmp_path)).collect()]
    assert sorted(found, key=repr) == sorted(((i, *row) for i, row in zip(ids, plain(TEXTS), strict=True)), key=repr)


def test_alignment_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert aligned_tokens(spark, str(tmp_path)).collect() == []


def test_alignment_of_all_documents(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    found = sorted(tuple(r) for r in aligned_tokens(spark, f"{data_dir}/sf0.001").collect())
    assert found == sorted((r.doc_id, *row) for r, row in zip(rows, plain([r.text for r in rows]), strict=True))
