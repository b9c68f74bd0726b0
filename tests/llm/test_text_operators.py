"""Operators on texts against plain versions of what they compute. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rillbill.llm import bpe, language, mixing, secrets, sharding, simhash, toxicity, warc

ODD = [None, "", " ", "\n\t", "7 7 7", "ñ é 中 \U0001F600", "a" * 50_000, "word " * 20_000, "same text", "same text"]


def documents(spark, texts, **columns):
    """Documents with an extra column for each name that operators use inside."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for name in ("score", "bucket", "order", "row", "fingerprint", "first", "spans", "label"):
        rows = rows.withColumn(name, F.lit("extra"))
    return rows.withColumns(columns)


def test_toxicity_learns_and_takes_odd_texts(spark):
    pick = random.Random(0)
    toxic = [i % 3 == 0 for i in range(300)]
    texts = [" ".join(pick.choices(["river", "stone", "cloud", "table", "green"], k=12) + ["vileword"] * bad) for bad in toxic]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic) if i < 200] + [(250, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = [row[0] for row in docs.orderBy("doc_id").select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert [score >= toxicity.TOXIC for score in scores[200:300]] == toxic[200:]
    assert len(scores) == len(texts) + len(ODD) and all(0 <= score < toxicity.TOXIC for score in scores[300:])
    empty = toxicity.fit_toxicity(docs, labels.limit(0))
    assert empty.score(np.array([1, 2])) < 0.01


def test_language_is_learned_and_undetermined_without_letters(spark):
    pick = random.Random(0)
    words = {"aa": ["kalo", "mira", "suto"], "bb": ["wrenth", "shold", "grimp"]}
    langs = ["aa", "bb"] * 100
    docs = documents(spark, [" ".join(pick.choices(words[lang], k=20)) for lang in langs] + ODD)
    known = docs.join(spark.createDataFrame([(i, lang) for i, lang in enumerate(langs) if i < 150], "doc_id long, lang string"), "doc_id", "left")
    model = language.fit_language(known)
    found = {row.doc_id: row for row in language.predict_language(docs, model).collect()}
    assert [found[i].lang_pred for i in range(200)] == langs
    assert [found[200 + i].lang_pred for i in range(5)] == ["und"] * 5
    nothing = language.predict_language(docs, language.fit_language(known.limit(0))).select("lang_pred").distinct().collect()
    assert [row[0] for row in nothing] == ["und"]


def test_rare_languages_are_learned(spark):
    pick = random.Random(0)
    words = {"aa": ["kalo", "mira", "suto"], "bb": ["wrenth", "shold", "grimp"], "cc": ["zyxu", "quoj", "vypz"]}
    langs = ["aa", "bb"] * 2000 + ["cc"] * 20
    docs = documents(spark, [" ".join(pick.choices(words[lang], k=20)) for lang in langs])
    known = docs.withColumn("lang", F.when(F.col("doc_id") >= 4000, "cc").when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    model = language.fit_language(known, max_texts=40)
    assert model.languages == ["aa", "bb", "cc"]
    assert [model.predict(" ".join(words[lang] * 5))[0] for lang in words] == list(words)


def test_tokens_equal_the_tokenizers_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    path = f"{folder}/byte_bpe_50k.json"
    pick = random.Random(1)
    parts = ["a", "b", " ", "the", "in", "\n", "1", "-", "é", "中", " x", "'s", "....", "==", "<|endoftext|>", " ", "ll"]
    texts = ODD + ["".join(pick.choices(parts, k=pick.randrange(1, 60))) for _ in range(400)]
    vocabulary = bpe.read_vocabulary(path)
    rows = bpe.decode_tokens(bpe.encode_texts(documents(spark, texts), vocabulary), vocabulary).collect()
    expected = Tokenizer.from_file(path).encode_batch([text or "" for text in texts], add_special_tokens=False)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.doc_id].ids
        assert row.text == (texts[row.doc_id] or "")
    assert len(rows) == len(texts)


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    pick = random.Random(2)
    base = [" ".join(f"w{pick.randrange(500)}" for _ in range(300)) for _ in range(6)]
    texts = ODD + [f"{text} end{i}" for i in range(8) for text in base] + base
    prints = [slow_fingerprint(text) for text in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4)
                     for i in range(len(texts))]
    rows = {row.doc_id: row for row in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i].fingerprint % 2 ** 64 for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == component
    assert simhash.near_duplicates(documents(spark, ODD).limit(0)).count() == 0


def test_any_number_of_blocks_finds_the_same_pairs(spark):
    pick = random.Random(3)
    prints = {pick.getrandbits(63) for _ in range(40)}
    prints |= {each ^ (1 << pick.randrange(63)) ^ (1 << pick.randrange(63)) ^ (1 << pick.randrange(63)) for each in list(prints)}
    rows = spark.createDataFrame(list(enumerate(sorted(prints))), "first long, fingerprint long")
    found = [{frozenset(pair) for pair in simhash.near_pairs(rows, 4, blocks).collect()} for blocks in (5, 6, 8)]
    assert found[0] == found[1] == found[2] and len(found[0]) >= 40


def test_secrets_need_their_partners():
    # Credentials made up for this test.
    bare, access = "Zx9" + "aB3dE5" * 6, "AKIA" + "Q7" * 8
    assert secrets.find_secrets(f"id {bare} end") == []
    assert [kind for kind, _, _ in secrets.find_secrets(f"{access}\n{bare}\nhttps://db.example.com/x")] == ["access", "secret", "endpoint"]
    assert [kind for kind, _, _ in secrets.find_secrets(f"{access}{' ' * 500}{bare}")] == ["access"]
    assert secrets.find_secrets("token=abc password: 'hunter22'") == [("assign", 10, 29)]
    assert secrets.find_secrets("token = token:abcdef") == []  # the first match takes the second word and fails
    assert secrets.find_secrets("x" + "ab12" * 6 + " https://example.com") == [("hex", 1, 25)]
    assert secrets.find_secrets(None) == secrets.find_secrets("") == []


def test_long_and_distant_parts_of_credentials_are_found():
    # Keys, tokens and names made up for this test.
    pick = random.Random(0)
    lines = ["".join(pick.choices("abcdefgXYZABC0123456789+/", k=64)) for _ in range(25)] + ["aB3x=="]
    key = "-----BEGIN PRIVATE KEY-----\\n" + "\\n".join(lines) + "\\n-----END PRIVATE KEY-----"
    account = f'{{"type": "service_account",\n\n "private_key": "{key}\\n",\n\n "client_id": "1234567"}}'
    assert [(kind, account[start:end]) for kind, start, end in secrets.find_secrets(account)] == [
        ("secret", key), ("identifier", 'client_id": "1234567')]
    assert secrets.find_secrets(key) == []
    for token in ("ghp_" + "aB3dE5" * 6, "sk_live_" + "aB3dE5" * 4):
        assert secrets.find_secrets(f"user_name: river {token}") == [("identifier", 0, 16), ("secret", 17, 17 + len(token))]
    bare, filling = "Zx9" + "aB3dE5" * 6, "color = green\n\n" * 30
    for text, kinds in ((f"[store]\nuser_id = river\n{filling}{bare}", 2), (f"[store]\nuser_id = river\n{filling}[other]\n{bare}", 0),
                        (f"user_id = river {'and so on ' * 50}{bare}", 2), (f"user_id = river\n{filling}{bare}", 0),
                        (f"{{user_id: river\n{filling}{{{bare}}}}}", 2), (f"{{user_id: river}}\n{filling}{{{bare}}}", 0)):
        assert len(secrets.find_secrets(text)) == kinds, text


def test_redaction_removes_secrets_only(spark):
    docs = documents(spark, ["secret=abcdefgh then text", None, "clean"])
    texts = [row[0] for row in docs.orderBy("doc_id").select(secrets.redacted(F.col("text"))).collect()]
    assert texts == ["[assign] then text", None, "clean"]
    assert secrets.secret_spans(docs).count() == 3


def test_archives_round_trip(spark, scratch):
    html = ["<p>" + "text " * 200, "<p>" + "text " * 200, None, "short", "short", "é" * 60, "é" * 60, "x" * 400_000]
    pages = spark.createDataFrame([(i, f"http://e.example/{i} a" if i else None, text) for i, text in enumerate(html)],
                                  "page_id long, url string, html string").withColumn("frame", F.lit(1))
    warc.write_archives(pages.repartition(2), f"{scratch}/archives")
    rows = {row.record_id: row for row in warc.read_archives(spark, f"{scratch}/archives").collect()}
    assert len(rows) == len(html) and all(row.problem is None for row in rows.values())
    for i, text in enumerate(html):
        row, payload = rows[f"<urn:page:{i}>"], (text or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.record_type == ("revisit" if i in (1, 6) else "response")
        assert row.refers_to == (f"<urn:page:{i - 1}>" if i in (1, 6) else None)
        assert row.payload == (None if i in (1, 6) else payload)


def test_damaged_records_are_reported():
    good = warc.record(1, "http://e.example/", b"payload", None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(good)["problem"] is None
    # Corrupted on purpose.
    assert "digest" in warc.parse_record(good.replace(b"payload\r\n\r\n", b"payl0ad\r\n\r\n"))["problem"]
    assert "length" in warc.parse_record(good[:-5])["problem"]
    assert "header" in warc.parse_record(b"junk")["problem"]


def test_shards_are_even_whole_and_shuffled(spark, scratch):
    docs = documents(spark, ODD + [f"text {i}" for i in range(1000)])
    sharding.write_shards(docs, f"{scratch}/shards", 7, "doc_id", "length(text)", seed=5)
    rows = spark.read.parquet(f"{scratch}/shards").select("row.*", "shard", "slot").toPandas()
    assert sorted(rows.doc_id) == list(range(1010))
    sizes = rows.groupby("shard").slot.agg(["count", "min", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all()
    order = rows.sort_values(["shard", "slot"]).doc_id.to_numpy()
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.15
    assert sharding.shuffled(docs.limit(0), 7, "doc_id", "1").count() == 0


@pytest.mark.parametrize("weights, blocks", [
    ([40, 25, 13, 1, 1, 0], [40, 25, 13, 1, 1, 0]),
    ([500 ** 0.5] + [1000 ** 0.5 / 38 ** 0.5] * 19, [50_000] + [5_300] * 19),
    ([1000, 1], [60_000, 60]),
    ([1 / (3 + i) for i in range(900)], [100_000 // (3 + i) for i in range(900)]),
], ids=["whole", "hot", "uneven", "many"])
def test_each_source_stays_within_a_block_of_its_share(weights, blocks):
    order, places = map(np.array, mixing.earliest_deadline_first(weights, blocks))
    assert np.bincount(order, minlength=len(blocks)).tolist() == blocks
    until = int(min(count / weight for weight, count in zip(weights, blocks) if count) * sum(weights) + 1e-6)
    for source, weight in enumerate(weights):
        slots = np.flatnonzero(order == source)
        assert places[slots].tolist() == list(range(blocks[source]))
        slots = slots[slots < until]
        # The share just before and just after each of the source's slots, where it is furthest off.
        before, after = (np.arange(len(slots)) + late - (slots + late) * weight / sum(weights) for late in (0, 1))
        assert before.min(initial=0) > -1 and after.max(initial=0) < 1


def test_mixing_keeps_every_row(spark):
    sources = ["big"] * 3000 + ["mid"] * 900 + ["small"] * 150 + [None] * 5
    docs = documents(spark, ["t"] * len(sources)).join(
        spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string"), "doc_id")
    rows = mixing.mixed(docs, "source", "doc_id", {"big": 2, "mid": 1, "small": 1}).select("row.*", "slot", "place").toPandas()
    assert sorted(rows.doc_id) == list(range(len(sources)))
    assert not rows.duplicated(["slot", "place"]).any() and sorted(rows.slot.unique()) == list(range(rows.slot.nunique()))
    blocks = rows.sort_values("slot").drop_duplicates("slot").source.fillna("").tolist()
    assert blocks[:6].count("big") in (2, 3)
    assert mixing.in_mixed_order(docs, "source", "doc_id").columns == docs.columns
    assert mixing.mixed(docs.limit(0), "source", "doc_id").count() == 0
