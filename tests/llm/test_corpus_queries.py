"""Every corpus job over a small folder of tables, against plain versions of what it returns."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from roadpulse.llm import byte_bpe, queries
from roadpulse.llm.page_text import page_text

# Made-up sentences; the words only have to tell the languages apart.
WORDS = {
    "en": "the house and with that this from there would their which about people water through where before".split(),
    "de": "der die und nicht haus wasser durch einen werden zwischen diese straße während schön über gegen keine".split(),
}
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "benchmark": "item_id long, text string",
}


def _documents() -> list[tuple]:
    rng = random.Random(8)
    texts = [(" ".join(rng.choices(WORDS[lang], k=rng.randrange(30, 90))), lang) for _ in range(40) for lang in WORDS]
    near = texts[0][0] + " " + texts[2][0] + " " + texts[4][0]
    odd = [None, "", " \n", "12,5 !?", "one", "One", "A\x1cb\x0bc d e", near * 3, near * 3 + " end", "long " * 20_000]
    rows = [*texts, *texts[:6], *texts[:3], *((text, None) for text in odd)]
    sources = ["s1", "s1", "s2", "s3", None]
    return [(3 * i + 1, text, lang, sources[i % 5], None) for i, (text, lang) in enumerate(rows)]


def _pages() -> list[tuple]:
    long, rows = "<p>é &amp; so on</p>" * 9, "<table><tr><td>a<td>b<tr><td>c</table>"
    return [(5, "http://a/", long), (2, None, long), (3, "http://b/", None), (4, "http://b/", rows), (9, "http://c/", rows), (7, "http://a/", long)]


def _vectors() -> list[tuple]:
    rng = np.random.default_rng(1)
    good = [(i, rng.uniform(-1, 1, 5).astype(np.float32).tolist(), None) for i in range(90)]
    return [*good, (100, None, 1), (120, [0.5, None, 0.1, 0.1, 0.1], 1), (140, [float("nan")] * 5, 1), (160, [float("inf")] * 5, 1), (180, good[0][1], 1)]


TABLES = {"documents": _documents(), "pages": _pages(), "embeddings": _vectors(), "benchmark": [(1, "water through the house"), (2, None)]}
DOCS = {row[0]: row[1] or "" for row in TABLES["documents"]}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The tables with their rows, and the same tables without any."""
    full, empty = str(tmp_path_factory.mktemp("full")), str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        rows = spark.createDataFrame(TABLES[name], schema)
        rows.coalesce(2).write.parquet(f"{full}/{name}.parquet")
        rows.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def _by_id(df, name: str = "doc_id") -> dict:
    rows = df.collect()
    found = {row[name]: row for row in rows}
    assert len(found) == len(rows)
    return found


def _words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def _sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_nearest_vectors(spark, folders):
    vectors = {i: [math.floor(64 * x) for x in v] for i, v, _ in TABLES["embeddings"] if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for query in (i for i in vectors if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)]
    found = queries.nearest_vectors(spark, folders[0]).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_token_files(spark, folders):
    library, start = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))), 0
    found = _by_id(queries.token_files_round_trip(spark, folders[0]))
    assert found.keys() == DOCS.keys()
    for doc_id, text in sorted(DOCS.items()):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert tuple(found[doc_id]) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_archived_pages(spark, folders):
    found = _by_id(queries.archive_round_trip(spark, folders[0]), "page_id")
    first = {}
    for page_id, _, html in sorted(TABLES["pages"], key=lambda row: row[0]):
        payload = (html or "").encode()
        refers = first.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        kind = ("response", None) if refers == page_id else ("revisit", refers)
        assert tuple(found[page_id]) == (page_id, len(payload), _sha(payload), *kind)
    assert len(found) == len(TABLES["pages"]) and {row["record_type"] for row in found.values()} == {"response", "revisit"}


def test_text_scores(spark, folders):
    found = _by_id(queries.text_scores(spark, folders[0]))
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in DOCS}
    tokens = {i: [*_words(text), "\n"] for i, text in DOCS.items()}
    counts = Counter(token for i, own in tokens.items() if not held_out[i] for token in own)
    total = sum(counts.values())
    assert found.keys() == DOCS.keys()
    for i, own in tokens.items():
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held_out[i], len(own), sum(t in counts for t in own), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert math.isfinite(row["score"]) and row["score"] <= 0


def test_near_duplicates(spark, folders):
    prints = {}
    for i, text in DOCS.items():
        words = _words(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j : j + 4]), 42) for j in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    smallest, before = {i: i for i in prints}, None
    while smallest != before:
        before = dict(smallest)
        smallest = {i: min(before[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = _by_id(queries.near_duplicates(spark, folders[0]))
    assert {i: (row["fingerprint"], row["component_id"]) for i, row in found.items()} == {i: (f"{prints[i]:016x}", smallest[i]) for i in prints}


def test_source_mixture(spark, folders):
    rows = queries.source_mixture(spark, folders[0]).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for i, text in DOCS.items()}
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows)
    assert all(row["n_words"] == sizes[row["doc_id"]] > 0 and row["epoch"] in (1, 2) for row in rows)
    assert {row["doc_id"] for row in rows if row["epoch"] == 2} <= {row["doc_id"] for row in rows if row["epoch"] == 1}
    assert 0 < sum(row["n_words"] for row in rows) <= sum(sizes.values()) / 2


def test_byte_bpe_tokens(spark, folders):
    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = _by_id(queries.byte_bpe_tokens(spark, folders[0]))
    expected = {i: library.encode_ordinary(text) for i, text in DOCS.items()}
    assert {i: tuple(row) for i, row in found.items()} == {i: (i, len(ids), _sha(" ".join(map(str, ids))), _sha(DOCS[i])) for i, ids in expected.items()}


def test_exact_duplicates(spark, folders):
    groups: dict[str, list[int]] = {}
    for i, text in DOCS.items():
        groups.setdefault(text, []).append(i)
    found = _by_id(queries.exact_duplicates(spark, folders[0]).select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
    assert {i: tuple(row) for i, row in found.items()} == {i: (i, max(own), len(own), i == max(own), _sha(text)) for text, own in groups.items() for i in own}


def test_page_texts(spark, folders):
    found = _by_id(queries.page_texts(spark, folders[0]), "page_id")
    assert {i: row["text"] for i, row in found.items()} == {i: page_text(html) for i, _, html in TABLES["pages"]}


def test_document_languages(spark, folders):
    found = _by_id(queries.document_languages(spark, folders[0]))
    assert found.keys() == DOCS.keys()
    for i, text, lang, *_ in TABLES["documents"]:
        row = found[i]
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in text or ""))
        assert lang is None or row["lang_pred"] == lang


JOBS = [
    queries.nearest_vectors, queries.token_files_round_trip, queries.archive_round_trip, queries.text_scores, queries.near_duplicates,
    queries.source_mixture, queries.byte_bpe_tokens, queries.exact_duplicates, queries.page_texts, queries.document_languages,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, folders, job):
    assert job(spark, folders[1]).count() == 0


def test_pipeline_stages(spark, folders):
    """Each stage keeps the columns and the rows it should; the last one has the tokens of what is left."""
    root = folders[0]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    known = corpus_pipeline.known_language(spark, docs, root)
    assert known.columns == docs.columns
    left = _by_id(known)
    assert {i for i, _, lang, *_ in TABLES["documents"] if lang} <= left.keys()
    assert all(any(c.isalpha() for c in row["text"]) for row in left.values())

    unique = _by_id(corpus_pipeline.without_copies(spark, docs, root))
    assert set(unique) == {max(i for i in DOCS if DOCS[i] == text) for text in DOCS.values()}

    groups = _by_id(queries.near_duplicates(spark, root))
    assert set(_by_id(corpus_pipeline.without_near_copies(spark, docs, root))) == {row["component_id"] for row in groups.values()}

    mixed = corpus_pipeline.mixed_sources(spark, docs, root)
    assert mixed.columns == docs.columns and 0 < len(_by_id(mixed)) < len(DOCS)

    final = _by_id(corpus_pipeline.run(spark, root))
    assert final and final.keys() <= unique.keys()
    assert all(row["decoded_sha256"] == _sha(DOCS[i]) for i, row in final.items())


def test_byte_bpe_needs_one_python_process_at_a_time(spark, folders):
    steps = queries.byte_bpe_tokens(spark, folders[0])._jdf.queryExecution().executedPlan().toString()
    assert steps.count("ArrowEvalPython") == 1
