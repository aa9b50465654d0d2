"""Collocations, SentencePiece tokens and likeness sampling against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from roadpulse.llm import phrases, queries, resampling, sentence_pieces

LOWER = str.maketrans({chr(x): chr(x + 32) for x in range(65, 91)})
ODD = [None, "", "  ", "A b, a B\tc!\x1cx\x85y Ünï", "a b c. a b\r\na b c a b c", "a b c. a b\r\na b c a b c", "n" * 5000, "ab " * 4000, "漢字かな交じり文😀 ▁x  y ", "\x00 end. Next,\n\n line"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated ids and rows, a null language, and extra columns named like the jobs' own."""
    rng = random.Random(3)
    texts = ODD + [" ".join(rng.choice(["the", "of", "Of", "cat", "dog,", "sat.", "on", "é"]) for _ in range(rng.randrange(60))) for _ in range(120)]
    rows = [(i, text, rng.choice(["en", "de", None]), i, "x") for i, text in enumerate(texts)] + [(4, ODD[4], "en", 0, "x")] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n int, w1 string").repartition(5)


def plain_collocations(rows, min_count, longest, top):
    counts, totals, found = {}, Counter(), {}
    for row in rows:
        lang = row["lang"] or "und"
        for piece in re.split("[.,;:!?\n-\r]", (row["text"] or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, times in counts.items():
        ranked = []
        candidates = {x: a for x, a in times.items() if len(x) > 1 and a >= min_count}
        for x, a in candidates.items():
            if any(b >= a and len(y) > len(x) and f" {' '.join(x)} " in f" {' '.join(y)} " for y, b in candidates.items()):
                continue
            score, cut = min((1000 * a * totals[lang] // (times[x[:k]] * times[x[k:]]), k) for k in range(1, len(x)))
            ranked.append((-score, -a, " ".join(x).encode(), times[x[:cut]], times[x[cut:]]))
        for rank, (score, a, x, left, right) in enumerate(sorted(ranked)[:top], 1):
            found[lang, rank] = (x.decode(), -a, left, right, totals[lang], -score)
    return found


@pytest.mark.parametrize("bits", [15, 20])  # with 2**15 shared entries, pruning is weaker and results are the same
def test_collocations_equal_plain_counting(docs, bits):
    found = phrases.collocations(docs, min_count=3, longest=4, top=50, bits=bits).collect()
    expected = plain_collocations(docs.collect(), 3, 4, 50)
    assert {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in found} == expected
    assert len(found) == len(expected) > 100


def test_windows_of_all_tasks_are_combined(docs):
    """Each window is counted up before the ROLLUP, however many tasks have seen it."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    everything = np.full(1 << 12, 255, dtype=np.uint8)  # rules out no run of words
    rows = phrases.window_counts(texts, [everything] * 3, 3, 15).collect()
    assert len({row[:4] for row in rows}) == len(rows) > 100
    assert sum(row["n"] for row in rows) == sum(len(re.findall("[^ \t.,;:!?\n-\r]+", row["text"] or "")) for row in docs.collect())


def test_collocations_of_an_empty_table(docs):
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_pieces_equal_the_library(spark, docs):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = docs.withColumn("ids", sentence_pieces.encode(spark, "text", model))
    rows = ids.withColumn("back", sentence_pieces.decode(spark, "ids", model)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["back"] == library.decode(row["ids"])


def test_joined_pieces_at_random_equal_the_library():
    """Pieces in random order join in ways that real text seldom shows."""
    encoder = sentence_pieces.PieceEncoder(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())
    rng, pieces = random.Random(7), list(encoder.model.pieces)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(3000)]
    assert [x.tolist() for x in encoder.encode_batch(texts)] == encoder.model.library.encode(texts)


def test_ids_that_no_text_gives_decode_like_the_library():
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), sentence_pieces.PieceDecoder(model)
    rng = random.Random(8)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(1, 32000)]) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids)


@pytest.mark.parametrize("longest", [1, 3])
def test_likeness_sample_equals_plain_scores(spark, docs, longest):
    target = spark.createDataFrame([("the cat sat, on É",), ("The dog",), (None,)], "text string")

    def plain(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [crc32(x.encode()) % 500 for x in runs]

    rows = docs.collect()
    corpus, wanted = (Counter(b for r in table for b in plain(r["text"])[1]) for table in (rows, target.collect()))
    s, t = sum(corpus.values()) + 500, sum(wanted.values()) + 500
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(500)]
    expected, eligible = [], []
    for row in rows:
        words, found = plain(row["text"])
        weight, h = sum(gain[b] for b in found), int(hashlib.sha256(f"5:{row['doc_id']}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append((row["doc_id"], len(found), weight, score))
        eligible += [(-score, row["doc_id"])] if words >= 20 else []
    sample = resampling.resample(docs, target, percent=30, longest=longest, buckets=500, seed=5).collect()
    assert sorted(r[:4] for r in sample) == sorted(expected)
    drawn = sorted((r["rank"], r["doc_id"]) for r in sample if r["rank"])
    assert drawn == [(rank, doc) for rank, (_, doc) in enumerate(sorted(eligible)[: 30 * len(eligible) // 100], 1)]


def test_likeness_sample_of_empty_tables(docs):
    assert resampling.resample(docs.limit(0), docs).count() == 0
    assert resampling.resample(docs, docs.limit(0)).count() == docs.count()


def test_jobs_over_a_folder(spark, docs, scratch):
    """The jobs' own settings: 100 occurrences, ids joined by commas, a tenth of the documents."""
    many = docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 1000)).unionByName(docs.withColumn("doc_id", F.col("doc_id") + 2000))
    many.write.parquet(f"{scratch}/documents.parquet")
    docs.limit(20).write.parquet(f"{scratch}/benchmark.parquet")
    found = queries.collocations(spark, scratch).collect()
    assert {(r["lang"], r["rank"]): (r["phrase"], *r[3:]) for r in found} == plain_collocations(many.collect(), 100, 5, 2000)
    library = sentencepiece.SentencePieceProcessor(model_file=str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    texts = {r["doc_id"]: r["text"] or "" for r in many.collect()}
    for row in queries.piece_tokens(spark, scratch).collect():
        ids = library.encode(texts[row["doc_id"]])
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    sample = queries.target_like_sample(spark, scratch)
    assert sample.count() == many.count() and sample.columns == ["doc_id", "n_features", "weight", "score", "rank"]
