"""Token counts, aligned tokens and resampling against plain versions of what they compute. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillbill.llm import alignment, bpe, importance, token_counts

ODD = [None, "", " ", "\n\n", "7 7 7", "ñ é 中 \U0001F600", "a" * 5_000, "aab" * 999, "word " * 20_000, "x <|endoftext|> y<|endoftext|>",
       "a▁b", "  two  spaces ", "<s> <0x41>", "tab\tline\nend", "中" * 300]
PICK = random.Random(0)
WORDS = ["river", "Stone's", "cloud", "the", "of", "unbelievable", "12345", "straße", "--", "\n", "Zürich"]
TEXTS = [" ".join(PICK.choices(WORDS, k=PICK.randrange(1, 60))) for _ in range(300)] + ODD + ["".join(PICK.choices("acgt", k=3000))] * 2


def documents(spark, texts=TEXTS):
    """Documents with extra columns named like those that the operators use inside; one row has no id."""
    rows = spark.createDataFrame([(i or None, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(5)
    return rows.withColumns({name: F.lit("extra") for name in ("chunk", "pair", "n_words", "score", "part", "able", "number", "n_bytes")})


@pytest.fixture(scope="module")
def vocabulary():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no byte_bpe_50k.json")
    from tokenizers import Tokenizer
    return bpe.read_vocabulary(path), Tokenizer.from_file(path)


def test_token_counts_equal_the_library(spark, vocabulary):
    known, library = vocabulary
    found = {row.doc_id or 0: (row.n_bytes, row.n_tokens) for row in token_counts.count_tokens(documents(spark), known).collect()}
    assert found == {i: (len((text or "").encode()), len(library.encode(text or "", add_special_tokens=False).ids))
                     for i, text in enumerate(TEXTS)}
    assert token_counts.count_tokens(documents(spark).limit(0), known).count() == 0


def test_long_words_are_counted_and_encoded_in_time(vocabulary):
    known, library = vocabulary
    word = "".join(PICK.choices("abcdefghijklmnopqrstuvwxyz", k=100_000))
    wanted = library.encode(word).ids
    assert token_counts.TokenCounter(known).counts([word]) == [len(wanted)]
    assert bpe.Encoder(known).encode([word])[0].tolist() == wanted


def walked(first: list[tuple[int, int]], second: list[tuple[int, int]]):
    """Groups and links of (token, length) lists, by walking along both."""
    groups, links, i, j, ends = [([first[0][0]], [second[0][0]])], [], 0, 0, [first[0][1], second[0][1]]
    while True:
        links.append((first[i][0], second[j][0]))
        left, right = ends[0] <= ends[1], ends[1] <= ends[0]
        if left and right:
            groups.append(([], []))
        i, j = i + left, j + right
        if i == len(first):
            return groups[:-1], links
        if left:
            groups[-1][0].append(first[i][0])
            ends[0] += first[i][1]
        if right:
            groups[-1][1].append(second[j][0])
            ends[1] += second[j][1]


def test_alignment_equals_walking_along_both_sides(spark, vocabulary, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as model:
        tokenizers = alignment.Tokenizers(vocabulary[0], model.read())
    monkeypatch.setattr(alignment, "CHUNK", 5_000)
    sides = tokenizers.encode(TEXTS)
    for text, tokens in zip(TEXTS, sides[1]):
        assert tokens.tolist() == (tokenizers.pieces.model.encode(text) if len(tokens) else [])
    walks = [walked(*([(token, known.lengths[token]) for token in side[i].tolist()] for known, side in zip(tokenizers.token_bytes, sides)))
             if len(sides[0][i]) else ([], []) for i in range(len(TEXTS))]
    counts = Counter(link for _, links in walks for link in links)
    highest = {}
    for (_, token), count in counts.items():
        highest[token] = max(count, highest.get(token, 0))
    assert sum(not groups for groups, _ in walks) == 3  # null, empty, and the one that holds the sign for a space
    found = {row.doc_id or 0: row for row in alignment.align_texts(documents(spark), tokenizers).collect()}
    for i, (groups, links) in enumerate(walks):
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert tuple(found[i])[1:] == (
            len(sides[0][i]), len(sides[1][i]), len(groups), len(links), hashlib.sha256(listed.encode()).hexdigest() if groups else "",
            sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links))
    assert alignment.align_texts(documents(spark).limit(0), tokenizers).count() == 0


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))
    return len(words), [zlib.crc32(each.encode()) % 10_000 for each in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_resampling_equals_scoring_every_text(spark):
    target = [*TEXTS[5:20], None, ""]
    own, goal = [features(text) for text in TEXTS], Counter(each for text in target for each in features(text)[1])
    source = Counter(each for _, found in own for each in found)
    sizes = sum(source.values()) + 10_000, sum(goal.values()) + 10_000
    gain = {each: math.floor(1000 * math.log((goal[each] + 1) * sizes[0] / ((source[each] + 1) * sizes[1]))) for each in source}
    wanted = {}
    for i, (_, found) in enumerate(own):
        noise = (int(hashlib.sha256(f"7:{i or ''}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(map(gain.get, found)) // max(len(found), 1)
        wanted[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
    able = sorted((-wanted[i][2], i) for i, (words, _) in enumerate(own) if words >= 20)
    for rank, (_, i) in enumerate(able[:len(able) // 4], 1):
        wanted[i][3] = rank
    texts = spark.createDataFrame([(text,) for text in target], "text string")
    found = importance.resampled(documents(spark), texts, percent=25, least_words=20, seed=7).collect()
    assert {row.doc_id or 0: list(row)[1:] for row in found} == wanted
    assert importance.resampled(documents(spark).limit(0), texts, percent=25, least_words=20, seed=7).count() == 0
