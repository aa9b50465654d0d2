"""The corpus jobs against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from roadpulse.llm import ball_tree, byte_bpe, exact_dedup, fuse_filter, katz, language, mixing, simhash, token_files, warc
from roadpulse.llm.page_text import page_text
from pyspark.sql import functions as F

TEXTS = [None, "", " ", "A b  c\n", "a b c d e f", "a b c d e f", "Ünï ́ x\x1cy　z  ", "<|endoftext|> it's 12,5", "word " * 3000, "n" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated id, and an extra column whose name the jobs use themselves."""
    rows = [(i, text, "en", "s1", i) for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], None, None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int")


@pytest.fixture(scope="module")
def ranks():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def test_byte_bpe_matches_the_library_and_decodes_back(spark, docs, ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    rows = docs.withColumn("ids", byte_bpe.encode(spark, "text", ranks)).withColumn("back", byte_bpe.decode(spark, "ids", ranks)).collect()
    for row in rows:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_token_files_round_trip(docs):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    rows = sorted(token_files.read_tokens(token_files.write_tokens(docs, definition, 2)).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted([*range(len(TEXTS)), 4])
    start = 0
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == [*library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids, 2]
        assert row["start"] == start
        start += len(ids)


def test_known_words_are_only_looked_up(monkeypatch):
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    tokenizer = token_files.WordTokenizer(definition)
    texts = ["It's (Über) l'\u00e9t\u00e9, \u00d7x\u00c3\u00df \u00e0\u00ad", "ÀÍÞ àíþ ÷1,5\x1cx ſ漢字", ""]
    first = [x.tolist() for x in tokenizer.encode_batch(texts, 2)]
    assert first == [[*tokenizer.library.encode(x, add_special_tokens=False).ids, 2] for x in texts]
    monkeypatch.setattr(token_files.WordTokenizer, "PIECE", None)
    assert [x.tolist() for x in tokenizer.encode_batch(texts, 2)] == first


def test_packed_values_of_every_length():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], dtype=np.uint32)
    control, data = token_files.pack(values)
    assert token_files.unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), len(values)).tolist() == values.tolist()


def test_fuse_filter_has_every_key():
    keys = np.random.default_rng(0).integers(0, 2**63, 5000, dtype=np.uint64)
    built = fuse_filter.build(keys)
    assert fuse_filter.may_contain(keys, *built).all()
    assert fuse_filter.may_contain(keys + np.uint64(1), *built).mean() < 0.02


def test_exact_duplicates_over_snapshot_and_batch(docs):
    found = exact_dedup.duplicate_groups(docs.where("doc_id < 5"), docs.where("doc_id >= 5")).collect()
    groups = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found}
    assert len(found) == len(TEXTS) + 1
    assert groups[0] == (1, 2, False) and groups[1] == (1, 2, True)
    assert groups[4] == (5, 3, False) and groups[5] == (5, 3, True)
    assert exact_dedup.duplicate_groups(docs.limit(0), docs.limit(0)).count() == 0


def test_large_batch_meets_a_small_snapshot_in_small_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_FILTER", 100)
    digests = spark.range(3000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("digest"), F.lit(1).alias("n"))
    buckets = exact_dedup.write_snapshot(digests.where("id < 50").select("digest", "n"), f"{tmp_path}/snapshot")
    dealt, _ = exact_dedup._dealt(digests.select("digest"), buckets)
    assert buckets == 1 and dealt.groupBy("bucket", "salt").count().agg(F.max("count")).first()[0] < 200
    known = exact_dedup.known_digests(spark, digests.select("digest"), f"{tmp_path}/snapshot", buckets)
    assert {r["digest"] for r in known.collect()} == {r["digest"] for r in digests.where("id < 50").collect()}


def test_near_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(0, 2**62, 40)]
    prints = sorted({x ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False) if b < 63) for x in base for _ in range(12)})
    links = simhash.link_fingerprints(spark.createDataFrame([(x,) for x in prints], "fp long"))
    found = {r["node"]: r["component"] for r in simhash.connected(links).collect()}
    smallest = {x: x for x in prints}
    for _ in prints:
        before = dict(smallest)
        for x in prints:
            smallest[x] = min(smallest[y] for y in prints if (x ^ y).bit_count() <= 4)
        if smallest == before:
            break
    assert {x: found.get(x, x) for x in prints} == smallest


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (700, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (902, [5])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = ball_tree.top_k(table, table.where("id % 20 = 0"), 5).collect()
    for query in range(0, 700, 20):
        scores = vectors @ vectors[query]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:5]
        assert sorted((r["rank"], -r["score"], r["vec_id"]) for r in found if r["query_id"] == query) == [(n, *x) for n, x in enumerate(best, 1)]


def test_vector_index_skips_shards_and_counts_copies_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_ROWS", 50)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(0, 5, 6) + 100 * (i % 4) * np.eye(6, dtype=int)[i % 4]).tolist(), "x") for i in range(600)]
    table = spark.createDataFrame([*rows, *rows[:50], (None, [1] * 6, "x"), (7, [0] * 6, "x")], "id long, vector array<long>, score string")
    folder = ball_tree.write_index(table, str(tmp_path / "index"))
    shards = spark.read.parquet(f"{folder}/index")
    assert shards.count() >= 12
    # Without the shards that the query can't need, the answer stays the same.
    query = table.where("id = 3")
    best = sorted((-int(np.dot(v, rows[3][1])), i) for i, v, _ in rows if i != 3)[:4]
    expected = [(3, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, ball_tree.search_index(folder, query, 4).collect())) == expected
    for row in shards.collect():
        if np.dot(row["center"], rows[3][1]) + row["radius"] * np.linalg.norm(rows[3][1]) < -best[-1][0] - 1:
            (tmp_path / "index" / row["file"]).rename(tmp_path / row["file"])
    assert len(list((tmp_path / "index").glob("*.tree"))) < shards.count()
    assert sorted(map(tuple, ball_tree.search_index(folder, query, 4).collect())) == expected
    assert ball_tree.top_k(table.limit(0), table, 4).count() == 0
    assert ball_tree.search_index(folder, table.limit(0), 4).count() == 0


def test_archive_round_trip(spark):
    long = "<p>é</p>" * 30
    pages = spark.createDataFrame([(3, "http://a/ b\n", long), (1, None, long), (2, "u", None), (4, "u", "x"), (5, "u", "x")], "page_id long, url string, html string")
    found = {r["id"]: r for r in warc.read_records(warc.write_archive(pages)).collect()}
    assert found[1]["record_type"] == "response" and bytes(found[1]["payload"]).decode() == long
    assert (found[3]["record_type"], found[3]["refers_to"], found[3]["payload_bytes"]) == ("revisit", 1, len(long.encode()))
    assert {found[i]["record_type"] for i in (2, 4, 5)} == {"response"}
    assert found[3]["digest"] == hashlib.sha256(long.encode()).hexdigest()


def test_language_profiles(spark):
    texts = {"en": "the cat and the dog sat on the mat with this thing", "de": "der hund und die katze sitzen auf dem teppich nicht"}
    rows = [(text, lang) for lang, text in texts.items()] * 3 + [(None, "en"), ("12 !", None)]
    table = spark.createDataFrame(rows, "text string, lang string")
    found = table.withColumn("found", language.identify_language("text", language.learn_profiles(table))).collect()
    for row in found:
        assert row["found"]["lang_pred"] == (row["lang"] if row["text"] in texts.values() else "und")
        assert 0 <= row["found"]["score"] <= 1


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("x", "a", 10.0), ("x", "b", 1000.0), ("y", "a", 50.0), ("y", "b", 30.0)], "p string, q string, capacity double")
    found = {(r["p"], r["q"]): r["budget"] for r in mixing.node_budgets(leaves, {"p": {}, "q": {}}, F.lit(400)).collect()}
    assert found == {("x", "a"): 10, ("x", "b"): 310, ("y", "a"): 50, ("y", "b"): 30}


def test_words_are_counted_without_a_list_of_them(spark):
    texts = [None, "", " \n", "a", " a", "a ", "\t\r\n a\x0b\x0cw  w\x1cw\x85w\u3000w 漢字 😀\n", "\x00 $1 \\ w", "word " * 30000]
    counted = spark.createDataFrame([(x,) for x in texts], "text string").select("text", mixing.count_words("text").alias("n"))
    assert [r["n"] for r in counted.collect()] == [len((x or "").encode().split()) for x in texts]
    assert "regexp_extract_all" not in counted._jdf.queryExecution().optimizedPlan().toString()


def test_mix_takes_whole_passes(docs):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix(docs, levels, {}, share=1.0, max_epochs=1)
    assert mixed.columns.count("epoch") == 1
    assert mixed.count() == docs.where(mixing.count_words("text") > 0).count()


def test_word_pair_probabilities_add_up(spark):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(["a b a b c", "a b", "b b b a", None, "c", "a c a c"])], "doc_id long, text string")
    model = katz.learn(table)
    pairs = {}
    for row in model.pairs.collect():
        pairs |= dict(zip(np.cumsum(katz._unpacked(row["codes"].asDict())).tolist(), katz._unpacked(row["times"].asDict()).tolist()))
    symbols, lower = [*range(len(model.vocabulary)), katz.OTHER], model.lower()
    for first in symbols:
        total = 0.0
        for second in symbols:
            n = pairs.get(first * katz.SYMBOLS + second, 0)
            total += model.discounts[min(n, 6) - 1] * n / model.given[first] if n else model.backoff[first] * lower[second]
        assert total == pytest.approx(1)
    assert katz.score(table, model).where("score < 0").count() == 6


def test_rare_words_keep_their_own_pairs(spark):
    """More words than have numbers, against counts in dictionaries."""
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{x}" for x in rng.permutation(np.r_[np.arange(i, 80_000, 40), rng.integers(0, 80_000, 1500), rng.integers(0, 30, 1500)])) for i in range(40)]
    texts = [*texts, *texts[:9], "w3 w79999 unseen w79998", "unseen", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = [["\n", *(t or "").split(), "\n"] for t in texts[:49]]
    words = Counter(w for t in learned for w in t[1:])
    pairs = Counter(p for t in learned for p in zip(t, t[1:]))
    total = sum(words.values()) + len(words) + 1
    model = katz.learn(table.where("doc_id < 49"))
    lost, seen = Counter(), Counter()
    times = Counter(pairs.values())
    common = 6 * times[6] / times[1]
    ratios = [((r + 1) * times[r + 1] / (r * times[r]) - common) / (1 - common) if times[r] else 0 for r in range(1, 6)]
    discounts = [d if 0 < d < 1 else (r - 0.5) / r for r, d in enumerate(ratios, 1)] + [1.0]
    assert model.discounts == pytest.approx(discounts)
    for (v, w), n in pairs.items():
        lost[v] += n * (1 - discounts[min(n, 6) - 1])
        seen[v] += (words[w] + 1) / total

    def probability(v, w):
        given = words[v] + (lost[v] <= 0)
        if n := pairs[v, w]:
            return n * discounts[min(n, 6) - 1] / given
        return (1 - (words[v] - lost[v]) / given if words[v] else 1) / (1 - seen[v]) * (words[w] + 1) / total

    found = {r["doc_id"]: r for r in katz.score(table, model).collect()}
    assert len(words) > katz.SYMBOLS and len(found) == len(texts)
    for i, text in enumerate(texts):
        own = ["\n", *(text or "").split(), "\n"]
        assert found[i]["score"] == pytest.approx(sum(np.log10(probability(*p)) for p in zip(own, own[1:])))
        assert found[i]["base_score"] == pytest.approx(sum(np.log10((words[w] + 1) / total) for w in own[1:]))
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own) - 1, sum(w in words for w in own[1:]))


@pytest.mark.parametrize("numbered", [0, 3, 7, 1 << 20])
def test_scores_do_not_depend_on_numbered_words(spark, numbered):
    """Word pairs are counted alike whether their words have numbers or not."""
    texts = ["a b a b c", "A b\td", "b b b a e f", None, "c e f", "a c a c g h", "unseen a e unseen", "", "a b a b c"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = katz.learn(table.where("doc_id < 6"), numbered=numbered)
    assert len(model.vocabulary) <= numbered + 1
    assert (model.tokens, model.distinct) == (29, 9)
    assert model.pairs.count() <= model.buckets  # pairs are packed, however rare their words
    learned = [["\n", *(t or "").lower().split(), "\n"] for t in texts[:6]]
    words = Counter(w for t in learned for w in t[1:])
    pairs = Counter(p for t in learned for p in zip(t, t[1:]))
    total, kept = sum(words.values()) + len(words) + 1, {p: n * model.discounts[min(n, 6) - 1] for p, n in pairs.items()}

    def probability(v, w):
        own = [p for p in pairs if p[0] == v]
        given = words[v] + (sum(kept[p] for p in own) >= words[v])
        if (v, w) in pairs:
            return kept[v, w] / given
        left = 1 - sum(kept[p] for p in own) / given if own else 1
        return left / (1 - sum((words[x] + 1) / total for _, x in own)) * (words[w] + 1) / total

    found = {r["doc_id"]: r for r in katz.score(table, model).collect()}
    for i, text in enumerate(texts):
        own = ["\n", *(text or "").lower().split(), "\n"]
        assert found[i]["score"] == pytest.approx(sum(np.log10(probability(*p)) for p in zip(own, own[1:])))
        assert found[i]["base_score"] == pytest.approx(sum(np.log10((words[w] + 1) / total) for w in own[1:]))
        assert (found[i]["n_tokens"], found[i]["n_known"]) == (len(own) - 1, sum(w in words for w in own[1:]))


def test_page_text_layout():
    html = "<title>t</title><p>one<p>two<br>three<ul><li>a<li>b</ul><table><tr><th>Name<th>Size<tr><td>abcdef<td>1</table><i hidden>no</i>"
    assert page_text(html) == "one\n\ntwo\nthree\n\n- a\n- b\n\nName    Size\nabcdef  1"
    assert page_text(None) == page_text("<script>x</script>") == ""


def test_page_text_keeps_what_stands_beside_rows_and_items():
    assert page_text("<table><tbody><form><tr><td>a<td>b</form></table>") == "a  b"
    assert page_text("<table><tbody><td>a<td>b<tr><td>c</table>") == "a  b\nc"
    assert page_text("<table>one<tr>two <i>three</i><form><td>a</td></form></tr><div>four<tr><td>b</div></table>") == "onetwo three\nfour\na\nb"
    assert page_text("<ul>see <b>this</b> first<li>a<li>b</ul>") == "  see this first\n- a\n- b"
    assert page_text("<ol>x<li>a</li>y<li>b</ol>") == "  x\n1. a\n  y\n2. b"


def test_page_text_of_fields_formulas_and_drawings():
    assert page_text("a<textarea>\n1 &lt; <b>2</b>\n  c</textarea>d") == "a\n1 < <b>2</b>\n  c\nd"
    assert page_text("<textarea>rest <p>of it") == "rest <p>of it"
    assert page_text("<select><option>a<option label=b>x<optgroup label=more><option>c</select>d") == "a\nb\nmore\nc\nd"
    assert page_text("so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math>") == "so x=1"
    assert page_text("<svg><title>no</title><defs/><path d='M0'/><text>a</text><text>b</text></svg>c<desc>d</desc>") == "a b cd"


def test_page_text_without_head_end_and_body_tags():
    assert page_text("<html><head>\n<title>t</title><meta charset=utf-8><p>text<p>more") == "text\n\nmore"
    assert page_text("<head><style>x</style> text <b>more</b>") == "text more"


def test_byte_bpe_of_odd_white_space_and_unknown_ids(spark, ranks):
    """Words that start, end or consist of white space, in texts made up of random pieces."""
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", " ", "　", "\x1c", "it's", "Überzahl", "a1b2", "...", "x" * 70, "\U0001f600", "don't\n", "'"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    assert [x.tolist() for x in byte_bpe.Encoder(byte_bpe.read_ranks(ranks)).encode_batch(texts)] == [library.encode_ordinary(text) for text in texts]
    lists = spark.createDataFrame([(1, [64, 65]), (2, None), (3, []), (4, [66])], "id long, ids array<int>").coalesce(1)
    got = {r.id: r.raw for r in lists.select("id", byte_bpe.decode(spark, "ids", ranks).alias("raw")).collect()}
    assert got == {1: bytes(library.decode_bytes([64, 65])), 2: None, 3: b"", 4: bytes(library.decode_bytes([66]))}
