"""Token files, packing and token totals against whole-text encoding."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hammerprice.llm.packing import pack_documents
from hammerprice.llm.patterns import cutting_patterns
from hammerprice.llm.token_files import TokenFile, read_token_files, write_token_files
from hammerprice.llm.token_totals import TokenTotals, token_counts
from hammerprice.llm.tokens import default_tokenizer_path, tokenizer_json, word_encoder

ODD = ["I'm don't'll 's A.B. ... é.. été, ΣΑΣ x̂ a  ̈d 12.5, 3,000.", "<|endoftext|> x<|ENDOFTEXT|>.", "\x0b　Été  STRASSE ß"]
DOCS = [(3, ODD[0]), (1, "one two three " * 900), (2, None), (5, ""), (None, "no id"), (4, ODD[1]), (4, ODD[2]), (7, "same"), (7, "same")]
SCHEMA = "doc_id bigint, text string"

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _whole(text: str | None) -> list[int]:
    return Tokenizer.from_file(default_tokenizer_path()).encode(text or "", add_special_tokens=False).ids


@needs_tokenizer
def test_word_by_word_equals_whole_texts():
    encode = word_encoder(tokenizer_json(default_tokenizer_path())).encode
    for text in ODD:
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == _whole(text)


@needs_tokenizer
def test_token_files_round_trip(spark, scratch):
    manifest = write_token_files(spark.createDataFrame(DOCS, SCHEMA), f"{scratch}/ids", default_tokenizer_path(), end_id=2)
    rows = sorted(read_token_files(manifest).collect(), key=lambda r: r.start)
    ordered = sorted(DOCS, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or ""))
    assert [r.id for r in rows] == [d[0] for d in ordered]
    start = 0
    for row, (_, text) in zip(rows, ordered):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start and ids == [*_whole(text), 2]
        start += len(ids)
    for path in (r.path for r in manifest.collect()):
        file = TokenFile(path)
        if (at := file.find(3)) is not None:
            assert file.ids(at).tolist() == [*_whole(ODD[0]), 2]
        assert file.find(99) is None


@needs_tokenizer
def test_damaged_frame_is_reported(spark, scratch):
    manifest = write_token_files(spark.createDataFrame([(1, "some words")], SCHEMA), f"{scratch}/ids", default_tokenizer_path(), 2)
    path = manifest.first().path.removeprefix("file:")
    with open(path, "r+b") as f:  # deliberately corrupted for this test
        f.seek(12)
        f.write(b"\xff\xff")
    with pytest.raises(Exception):
        TokenFile(path if path.startswith("//") else f"file:{path}").ids(0)


@needs_tokenizer
def test_every_id_is_packed_once(spark):
    pieces = pack_documents(spark.createDataFrame(DOCS, SCHEMA), default_tokenizer_path(), capacity=2048).collect()
    assert sum(p.length for p in pieces) == sum(len(_whole(t)) + 1 for _, t in DOCS)
    long = b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == 1)
    assert np.frombuffer(long, "<u4").tolist() == [*_whole(DOCS[1][1]), 1]
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 2048
    assert pack_documents(spark.createDataFrame([], SCHEMA), default_tokenizer_path()).count() == 0


@needs_tokenizer
def test_pipeline_sequences_hold_their_tokens(spark, scratch):
    pieces = corpus_pipeline.pack(spark, spark.createDataFrame(DOCS, SCHEMA), scratch).collect()
    texts = {3: ODD[0], 1: DOCS[1][1], 5: ""}
    for key, text in texts.items():
        ids = b"".join(p.ids for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == key)
        assert np.frombuffer(ids, "<u4").tolist() == [*_whole(text), 1]


def test_patterns_place_all_pieces_with_little_waste():
    rng = np.random.default_rng(7)
    histogram = dict(Counter(np.minimum(rng.geometric(0.02, 5000), 128).tolist()))
    placed, sequences = Counter(), 0
    for pattern, times in cutting_patterns(histogram, 128):
        assert sum(size * n for size, n in pattern.items()) <= 128
        sequences += times
        for size, n in pattern.items():
            placed[size] += n * times
    assert placed == histogram
    assert sequences <= 1.01 * sum(s * n for s, n in histogram.items()) / 128 + 1
    assert cutting_patterns({}, 128) == []


@needs_tokenizer
def test_totals_follow_inserts_revisions_and_deletes(spark, scratch):
    texts = [(1, "a", "en", "one two"), (2, "a", "en", None), (3, None, "en", "three"), (4, "b", "en", "one two four")]
    docs = spark.createDataFrame(texts, "doc_id bigint, source string, lang string, text string")
    counts = {r.id: (r.source, r.lang, r.n_tokens) for r in token_counts(docs, default_tokenizer_path()).collect()}
    assert {i: n for i, (_, _, n) in counts.items()} == {i: len(_whole(text)) for i, _, _, text in texts}
    image = "struct<source:string,lang:string,n_tokens:bigint>"
    kind = f"before {image}, after {image}"
    totals = TokenTotals(spark, f"{scratch}/totals")
    batches = {
        "1": [(None, counts[1]), (None, counts[2]), (None, counts[3]), (None, ("c", None, None)), (None, None)],
        "2": [(counts[1], counts[4]), (counts[3], None)],
    }
    for name, is_new in (("1", True), ("2", True), ("1", False)):
        assert totals.apply(name, spark.createDataFrame(batches[name], kind), "v1") == is_new
    rows = {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in totals.totals().collect()}
    assert rows == {("a", "en", "v1"): (1, 0), ("b", "en", "v1"): (1, counts[4][2]), ("c", None, "v1"): (1, 0)}
