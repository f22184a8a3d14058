"""Texts of a million characters without the usual breaks; all are made up for the tests."""

import base64
import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from matchday.llm import piece_encoding, secret_scan

RANDOM = base64.b64encode(random.Random(1).randbytes(750_000)).decode()


@pytest.mark.parametrize("text", [RANDOM, "a" * 1_000_000, "".join(map(chr, range(0x4E00, 0x9FFF))) * 5], ids=["random", "one letter", "han"])
def test_unbroken_texts_get_the_pieces_of_the_library(text):
    from sentencepiece import SentencePieceProcessor

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = piece_encoding.default_model()
    words = ["▁" + text, "▁short", "▁" + text[:3000]]
    ids, counts = piece_encoding.encode_words(words, piece_encoding.Matcher(piece_encoding.load_pieces(path)))
    library = SentencePieceProcessor(model_file=path)
    expected = [library.encode(w[1:]) for w in words]
    assert counts.tolist() == [len(x) for x in expected]
    assert ids.tolist() == [i for x in expected for i in x]


def test_thousands_of_secrets_in_one_text(spark):
    digests = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(15_000)]
    texts = ["é " + " ".join(digests), " ".join(f"token={d} é" for d in digests[:2000]), RANDOM]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    odds = secret_scan.fit_markov(secret_scan.labelled_samples(spark, docs.limit(0).unionByName(spark.createDataFrame([(0, "plain words about nothing special " * 50)], docs.schema))))
    found = secret_scan.scan_secrets(docs, odds).select("doc_id", "secrets", secret_scan.redacted(F.col("text"), F.col("secrets")).alias("clean"))
    rows = {r.doc_id: r for r in found.collect()}
    assert [(s.start, s.end) for s in rows[0].secrets] == [m.span() for m in re.finditer("[0-9a-f]{64}", texts[0])]
    assert rows[0].clean == "é " + " ".join(["[secret]"] * len(digests))
    assert [s.kind for s in rows[1].secrets] == ["assign", "hex"] * 2000
    assert rows[1].clean == " ".join(["[secret] é"] * 2000)
    assert [(s.kind, s.start, s.end) for s in rows[2].secrets] == [("random", 0, len(RANDOM))]
