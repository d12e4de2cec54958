"""The corpus pipeline on small made-up documents, some without an id and some that share one."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopstream.llm import shared
from shopstream.llm.word_tokens import encoder, tokenizer_file


@pytest.fixture()
def corpus(spark, scratch_dir):
    """Made-up texts: even numbers are good, odd ones junk; the benchmark holds a passage of text 8."""
    draw = random.Random(12)
    prose = lambda: " ".join(draw.choice(["alpha", "beta", "gamma", "delta"]) + draw.choice("abcdefgh") for _ in range(60))
    texts = [prose() if i % 2 == 0 else prose().upper() + "!!! ### !!!" for i in range(80)]
    rows = [(i, text) for i, text in enumerate(texts[:60])]
    rows += [(None, text) for text in texts[60:]]  # no id
    rows += [(0, texts[0]), (2, texts[2]), (None, texts[62])]  # copies, also under one id
    rows += [(8, prose()), (10, prose())]  # other texts under known ids
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "length(text) + 0L as n_chars").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(12, 60)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(0, " ".join(texts[8].split()[5:25]))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    good = [(i, text) for i, text in rows[:80] if text.islower()] + rows[-2:]
    return scratch_dir, rows, good, texts[8]


def test_every_row_is_judged_by_itself(spark, corpus):
    folder, rows, good, leaked = corpus
    found = lambda docs: sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)
    docs = corpus_pipeline.keep_good(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert found(docs) == sorted((row for row in rows if row[1].islower()), key=str)
    docs = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    assert found(docs) == sorted(good, key=str)
    docs = corpus_pipeline.drop_leaked(spark, docs, folder)
    assert found(docs) == sorted((row for row in good if row[1] != leaked), key=str)


def test_dropping_copies_leaves_other_texts_where_they_are(spark, scratch_dir):
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(100)]
    rows = [(i, i, text) for i, text in enumerate([*texts, *texts[:30]])]
    docs = spark.createDataFrame(rows, f"doc_id long, {corpus_pipeline.ROW} long, text string")
    places = lambda docs: {r.doc_id: (r.place, r.text) for r in docs.select("doc_id", "text", F.spark_partition_id().alias("place")).collect()}
    before = places(docs)
    assert len({place for place, _ in before.values()}) > 1
    assert places(corpus_pipeline.keep_one_of_each(spark, docs, scratch_dir)) == {i: before[i] for i in range(100)}


@pytest.mark.parametrize("filter_words", [1 << 20, 1])
def test_rows_that_the_filter_cannot_clear_are_kept_too(spark, monkeypatch, filter_words):
    monkeypatch.setattr(shared, "FILTER_WORDS", filter_words)
    rows = spark.range(-300, 300).selectExpr("id", "id % 7 as other")
    for dropped in (range(0), range(-500, 500, 3), range(-300, 300)):
        found = shared.without(rows, spark.createDataFrame([(i,) for i in dropped], "id long"), "id")
        assert sorted(r.id for r in found.collect()) == [i for i in range(-300, 300) if i not in dropped]


def test_packed_sequences_hold_all_tokens(spark, corpus):
    folder, rows, *_ = corpus
    long = " ".join(text for _, text in rows)  # cut into several pieces
    docs = spark.createDataFrame([*rows, (None, long), (5, None)], "doc_id long, text string")
    encode = encoder(tokenizer_file("word_bpe_49k.json"), False).encode
    sequences, documents = {}, {}
    for row in sorted(corpus_pipeline.pack_sequences(spark, docs, folder).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset * 4 == len(sequences.setdefault(row.sequence_id, bytearray())) and row.length * 4 == len(row.ids)
        sequences[row.sequence_id] += row.ids
        documents.setdefault((row.doc_id, row.corpus_row), {})[row.start] = bytes(row.ids)
    assert max(map(len, sequences.values())) <= 4 * 2048
    found = [(doc_id, b"".join(ids for _, ids in sorted(pieces.items()))) for (doc_id, _), pieces in documents.items()]
    assert sorted(found, key=str) == sorted(((i, encode(text or "") + bytes(4)) for i, text in [*rows, (None, long), (5, None)]), key=str)
