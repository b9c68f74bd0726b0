"""The corpus pipeline. Documents, labels and vocabulary are made up for the tests, the credential too."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rillbill.llm import bpe
from rillbill.llm.storage import stored


@pytest.fixture
def tokenizer(scratch, monkeypatch):
    with open(f"{scratch}/byte_bpe_50k.json", "w", encoding="utf-8") as file:
        json.dump({"added_tokens": [], "model": {"vocab": bpe.byte_letters() | {"ab": 256}, "merges": ["a b"]}}, file)
    monkeypatch.setenv("TOKENIZER_DIR", scratch)


def test_tokens_keep_the_place_in_the_mix(spark, tokenizer):
    rows = [(i if i else None, f"text {i}", "big" if i % 5 else "small") for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartitionByRange(7, "source", "doc_id")
    mixed = corpus_pipeline.in_mixed_order(spark, stored(docs, "docs"), "")
    tokens = stored(corpus_pipeline.as_tokens(spark, stored(mixed, "mixed"), ""), "tokens")
    found = tokens.orderBy("part", "place").select("doc_id", F.octet_length("ids").alias("size")).toPandas()
    assert sorted(found.doc_id.fillna(0)) == list(range(5000)) and (found["size"] >= 4 * 6).all()
    small = (found.doc_id.fillna(0) % 5 == 0).to_numpy()
    # Square roots of 4000 and 1000 give the small source a third until it runs out after 3000 rows.
    assert all(abs(small[:end].sum() - end / 3) <= 100 for end in range(0, 3000, 50))


def words(pick: random.Random) -> str:
    return " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(40))


def test_all_stages_take_effect(spark, scratch, tokenizer):
    pick = random.Random(0)
    texts = [words(pick) + " vileword" * (i % 4 == 0) for i in range(400)]
    texts += [texts[1], texts[1] + " ", "password=abcdefgh123 " + words(pick), None, "", words(pick)]
    rows = [(i, text, "en", f"source {i % 3}", len(text or "")) for i, text in enumerate(texts)]
    rows[-1] = (None, *rows[-1][1:])
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = corpus_pipeline.run(spark, scratch).toPandas()
    kept = {None if id_ != id_ else int(id_): ids for id_, ids in zip(found.doc_id, found.ids)}
    # Toxic ones go, then copies of 1 and one of the two without words; the rest stays, the one without id too.
    assert set(kept) == {i for i in range(400) if i % 4} | {402, 403, None}
    assert len(kept[403]) == 0 and len(kept[1]) > 0
    letters = {number: letter for letter, number in bpe.byte_letters().items()} | {256: "ab"}
    secret = "".join(letters[int.from_bytes(kept[402][i:i + 4], "little")] for i in range(0, len(kept[402]), 4))
    assert "abcdefgh123" not in secret
    assert len(found) == len(found.drop_duplicates(["part", "place"]))


def test_empty_tables(spark, scratch, tokenizer):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"), ("labels", "doc_id long, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
