"""Small tables made up for the tests, odd rows included; results are compared with plain versions."""

import hashlib
import os
import random
import re
import textwrap
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchday.llm import decontamination, html_extraction, license_scan, near_duplicates, piece_encoding, queries, repeated_text
from matchday.llm import secret_scan, toxicity, url_filter, vector_search
from matchday.llm.components import connected_components
from matchday.llm.text import PIECE

WORDS = [f"w{i}" for i in range(400)]
BASE = " ".join(WORDS[:60])
# The extra columns have names that operators use for their own results.
SCHEMA = "doc_id long, text string, secrets string, passages int, run int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "one", "é" * 100, BASE, BASE, BASE + " changed", "a" * 300_000]


def test_repeated_bytes_match_a_plain_search(spark):
    texts = [*ODD, "x" + BASE[30:200] + "y", "ab" * 200, BASE[100:149], BASE[100:150]]
    rows = {r.doc_id: r for r in repeated_text.without_repeats(documents(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[a:a + 50] for a in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, int)
        for a, s in enumerate(strings):
            if s in seen:
                gone[a:a + 50] = 1
        seen.update(strings)
        assert rows[i].n_bytes == len(data)
        assert rows[i].kept == bytes(np.frombuffer(data, np.uint8)[gone[:-1] == 0])
        assert rows[i].n_removed == gone.sum()
        assert rows[i].n_spans == (np.diff(gone, prepend=0) == 1).sum()


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    texts = list(ODD[:-1])
    for size in (8, 40, 200):
        start = rng.choice(WORDS, size).tolist()
        for edits in (0, 0, 1, 2, 3, 8):
            words = list(start)
            for at in rng.integers(0, size, edits):
                words[at] = f"new{rng.integers(1 << 30)}"
            texts.append(" ".join(words).upper() if edits == 1 else "  ".join(words))
    # Two frequent passages: texts with both are compared first, but those with one are linked with each other only.
    p, q = (" ".join(f"{name}{i}" for i in range(size)) for name, size in (("p", 32), ("q", 16)))
    texts += [f"{passage} end{i}" for i, passage in enumerate([f"{p} {q}"] * 6 + [p] * 6 + [q] * 20)]
    sets = []
    for text in texts:
        words = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").lower()) if w]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(sets)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    for _ in sets:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == component
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(3, 40)] + [(50, 60), (60, 50), (70, 70)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 3 for i in range(3, 41)}, 50: 50, 60: 50}


def test_components_take_few_tasks(spark):
    """Each task of a shuffle leaves files behind, however few links there are."""
    links = spark.createDataFrame([(i, i + 1) for i in range(3, 12)], "a long, b long")
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    group = f"components-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "connected components")
    try:
        assert {r.component for r in connected_components(links).collect()} == {3}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    done = [info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s))]
    assert 0 < max(done) <= max(5, spark.sparkContext.defaultParallelism)


def test_near_duplicates_join_the_texts_of_a_repeated_id(spark):
    one, other, third = (" ".join(f"{name}{i}" for i in range(20)) for name in "xyz")
    rows = [(3, other), (5, one), (5, other), (6, one), (7, third), (7, third), (None, third), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 3), (5, 3), (6, 3), (7, 7), (7, 7)]


def test_secrets_keep_every_known_kind_and_add_random_strings(spark):
    key = "kJ8s/Qz0+Lm4Xv7TtR2wYb9NcE1uGh5A"  # made up for the test
    text = f'é𝄞 password = "abcdef1" token=ab secret: {"0a1b" * 8} AKIA{"Z9" * 9} see {key} and antidisestablishmentarianism'
    odds = secret_scan.fit_markov(secret_scan.labelled_samples(spark, documents(spark, [" ".join(["plain words about nothing special, established by a librarian; maintained in distant estates"] * 50)])))
    rows = secret_scan.scan_secrets(documents(spark, [text, None, ""]), odds).orderBy("doc_id").collect()
    spans = [(s.kind, text[s.start:s.end]) for s in rows[0].secrets]
    assert spans == [("assign", 'password = "abcdef1'), ("assign", f'secret: {"0a1b" * 8}'), ("hex", "0a1b" * 8), ("access", f'AKIA{"Z9" * 9}'), ("random", key)]
    assert rows[1].secrets == rows[2].secrets == []
    clean = secret_scan.scan_secrets(documents(spark, [text]), odds).select(secret_scan.redacted(F.col("text"), F.col("secrets"))).first()[0]
    assert clean == 'é𝄞 [secret]" token=ab [secret] [secret] see [secret] and antidisestablishmentarianism'


def test_benchmark_items_are_found_in_spite_of_replaced_words(spark):
    item = WORDS[100:130]
    changed = [w if i % 7 else "other" for i, w in enumerate(item)]
    texts = ["before " + " ".join(item) + " after", " ".join(changed), " ".join(item[:8] + WORDS[:50]), BASE, None, ""]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_equal, r.n_words) for r in found} == {(0, 1, 30, 30), (1, 1, 25, 30)}
    assert sorted(r.doc_id for r in decontamination.without_benchmark(documents(spark, texts), benchmark).collect()) == [2, 3, 4, 5]


def test_benchmark_items_are_found_by_any_window_and_by_long_quotes(spark, monkeypatch):
    every = lambda size, n: " ".join(f"new{i}" if i % n == 0 else w for i, w in enumerate(WORDS[:size]))
    quote = lambda size: " ".join(["before"] * 9 + WORDS[20:20 + size] + ["after"] * 50)
    benchmark = spark.createDataFrame([(i, " ".join(WORDS[:size])) for i, size in enumerate((45, 120, 59))], "item_id long, text string")
    texts = [every(45, 6), every(120, 5), quote(29), quote(13), quote(12)]
    for most in (decontamination.MAX_BROADCAST_SEEDS, 0):
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", most)
        found = {(r.doc_id, r.item_id): r.n_equal for r in decontamination.benchmark_overlaps(documents(spark, texts), benchmark).collect()}
        assert found[0, 0] == 37 and found[1, 1] == 96 and found[2, 2] == 29 and found[3, 2] == 13
        assert not [key for key in found if key[0] == 4]


def test_top_k_matches_a_full_search(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-50, 50, 6) for i in range(0, 3000, 3)}
    vectors[9] = vectors[6]
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(1, [1, 2])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = vector_search.top_k(table.where("id % 50 = 0 or id = 1"), table).orderBy("query_id", "rank").collect()
    expected = [(q, i) for q in vectors if q % 50 == 0 for i in sorted((i for i in vectors if i != q), key=lambda i: (-int(vectors[i] @ vectors[q]), i))[:5]]
    assert [(r.query_id, r.id) for r in found] == expected
    bad = spark.createDataFrame([([1.0, None],), (None,), ([float("nan")],), ([float("inf")],), ([0.5],)], "v array<float>")
    assert [r[0] for r in bad.select(vector_search.usable(F.col("v"))).collect()] == [False] * 4 + [True]


def test_scoring_passages_match_all_sums():
    rng = np.random.default_rng(3)
    for _ in range(50):
        at = np.flatnonzero(rng.random(30) < 0.3)
        scores = np.full(30, -0.7)
        scores[at] = rng.random(len(at)) * 3
        found = toxicity.segments(at.tolist(), scores[at].tolist(), -0.7)
        best = max((scores[a:b].sum() for a in range(30) for b in range(a + 1, 31)), default=0)
        assert max((s for _, _, s in found), default=best) == pytest.approx(best)
        assert all(scores[a:b].sum() == pytest.approx(s) for a, b, s in found)


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(np.where(rng.random(60) < (0.1 if i % 3 == 0 else 0), "vileword", rng.choice(WORDS, 60))) for i in range(300)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(5, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    wrong = sum((scores[i] >= 0.7) != ("vileword" in texts[i]) for i in range(200, 300))
    assert wrong == 0 and max(scores[300], scores[301]) < 0.3
    unlabelled = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, unlabelled).where("toxicity >= 0.7").count() == 0


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    from sentencepiece import SentencePieceProcessor

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = piece_encoding.default_model()
    texts = [*ODD[:-1], "a\nb\n\n c ", "日本語 ☃ 𝄞x\x00", "aaaaaaa aaaaaaaaaaaaaaaaa", "foo_bar(baz) 12345"]
    model, library = piece_encoding.load_pieces(path), SentencePieceProcessor(model_file=path)
    encoded = piece_encoding.encode(documents(spark, texts), model)
    assert {r.doc_id: r.pieces for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in piece_encoding.decode(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_a_large_batch_is_encoded_and_decoded_in_parts():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = piece_encoding.load_pieces(piece_encoding.default_model())
    texts = [None, *(f"{i} {' '.join(WORDS)} " * 30 for i in range(2 * PIECE // len(" ".join(WORDS)) // 10))]  # made up for the test
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    encoded = list(piece_encoding.encoder(model, keep=("text",))(iter([batch])))
    assert max(sum(len(t or "") for t in b.column("text").to_pylist()) for b in encoded) <= PIECE
    whole = pa.Table.from_batches(encoded).drop_columns("text").combine_chunks().to_batches()
    assert len(whole) == 1
    decoded = list(piece_encoding.decoder(model, keep=("pieces",))(iter(whole)))
    assert max(len(b.column("pieces").flatten()) for b in decoded) <= PIECE < len(whole[0].column("pieces").flatten())
    assert [t for b in decoded for t in b.column("text").to_pylist()] == [t or "" for t in texts]


def test_piece_query_decodes_every_document(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    documents(spark, ODD[:-1]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.piece_ids(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD[:-1])}
    assert all(r.decodes_to_text for r in rows)


def test_urls_follow_the_longest_rule_and_else_the_model(spark):
    urls = ["http://A.example.com/en/1", "https://www.example.com/en/2?x", "http://other.com", "x", None, "http://cheappills.org/buy", "http://nicebooks.org/read"]
    taught = [f"http://cheappills{i}.net/es/{i}" for i in range(30)] + [f"http://nicebooks{i}.com/{i}" for i in range(30)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate([*urls, *taught])], "page_id long, url string, host string")
    counts = spark.createDataFrame([("cheap", 9), ("pills", 9), ("nice", 9), ("books", 9)], "word string, n long")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    rows = {r.page_id: r for r in url_filter.filter_urls(pages, counts, rules).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(5)] == [("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/2", "www.example.com/en/"), ("other.com", "", None), ("", "", None), ("", "", None)]
    assert [rows[i].verdict for i in (0, 1, 5, 6)] == ["block", "allow", "block", "allow"]
    assert url_filter.best_split("cheappillsx", {"cheap": 9, "pills": 9}, 18) == ["cheap", "pills", "x"]


def test_main_text_of_pages(spark):
    page = "<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>\n text.<p>Second.{}</article><footer>&copy; us</footer>"
    sources = [page.format("")] * 20 + [None, "", "<", "plain", page.format("<script>x</script><br>end")]
    pages = spark.createDataFrame([(i, "u", s) for i, s in enumerate(sources)], "page_id long, url string, html string")
    texts = [r.text for r in html_extraction.extract_main_text(pages, html_extraction.fit_trees(pages)).orderBy("page_id").collect()]
    assert texts[0] == "Title & more\n\nFirst bold text.\n\nSecond."
    assert texts[20:22] == ["", ""] and texts[24].endswith("Second. end")
    assert html_extraction.fit_trees(pages.where("html = 'plain'")) == []


def test_license_notices_tell_versions_apart(spark):
    texts = ["Text. This work is licensed under the GNU General Public License, version 2. More", "Released under the MIT license\nno", "a driving license", None, ""]
    found = license_scan.find_notices(documents(spark, texts)).collect()
    assert {(r.doc_id, r.sentence, r.license) for r in found} == {(0, 1, "GPL-2.0"), (1, 0, "MIT")}


def test_license_headers_and_permission_texts_are_found_over_lines(spark):
    wrapped = lambda text, width: "\n".join(f" * {line}" for line in textwrap.wrap(text, width))
    texts, expected = [], []
    for name, _, wording in license_scan.TEXTS:
        for width in (40, 70, 10_000):
            texts.append(f"First line.\n/*\n{wrapped(f'Copyright 2020 A. Author. {wording}', width)}\n */\nint main() {{}}")
            expected.append(name)
    texts += ["Licensed under the Apache\nLicense, Version 2.0.", "// SPDX-License-Identifier: GPL-3.0-or-later", "Available under CC BY 4.0.", "Released under the ISC License.", "SPDX-License-Identifier: LGPL-2.1-only", "Distributed under the Boost Software License, Version 1.0.", "Licensed under the Eclipse Public License 2.0", "He asked for permission to use the source"]
    expected += ["Apache-2.0", "GPL-3.0", "CC-BY-4.0", "ISC", "LGPL-2.1", "BSL-1.0", "EPL-2.0"]
    found = license_scan.find_notices(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(expected))


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert repeated_text.without_repeats(docs).count() == 0
    assert secret_scan.scan_secrets(docs, secret_scan.fit_markov(secret_scan.labelled_samples(spark, docs))).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).count() == 0
    assert license_scan.find_notices(docs).count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    assert vector_search.top_k(vectors, vectors).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert html_extraction.extract_main_text(pages, html_extraction.fit_trees(pages)).count() == 0
    counts = spark.createDataFrame([], "word string, n long")
    assert url_filter.filter_urls(pages, counts, {"com/": "allow"}).count() == 0
    assert decontamination.benchmark_overlaps(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_two_large_overlapping_groups_of_near_copies_lose_no_link(spark):
    """Copies drift away from two originals that share half of their text, so many are linked only with each other."""
    rng = random.Random(11)
    halves = [[f"{name}{i}" for i in range(90)] for name in "abc"]
    texts = []
    for original in (halves[0] + halves[1], halves[1] + halves[2]):
        for _ in range(60):
            words = list(original)
            for _ in range(rng.choice([1, 3, 6, 9])):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
            texts.append(" ".join(words))
    sets = [set(zip(*[t.split()[i:] for i in range(5)], strict=False)) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group and 2 < len(set(group)) < 100
