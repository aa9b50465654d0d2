"""The corpus jobs over a folder of Parquet tables, each ``(spark, root) -> DataFrame``.

``documents`` holds doc_id, text, lang and source.  Model and tokenizer
files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import ball_tree, byte_bpe, exact_dedup, katz, language, mixing, page_text, phrases, resampling, sentence_pieces, simhash, token_files, warc
from roadpulse.llm.storage import small_batches, stored
from roadpulse.session import read_table

HELD_OUT_ONE_IN = 5
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, a few MB at most."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def _remainder(modulus: int) -> Column:
    """A remainder of the checksum of the id as text, which decides what models learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(modulus))


def learned_profiles(docs: DataFrame) -> language.Profiles:
    return language.learn_profiles(docs.where(_remainder(HELD_OUT_ONE_IN) != 0))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, from profiles of four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    found = language.identify_language("text", learned_profiles(docs))
    return docs.select("doc_id", (_remainder(HELD_OUT_ONE_IN) == 0).alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical texts, the largest id staying."""
    return repeated_texts(read_table(spark, root, "documents"))


def repeated_texts(docs: DataFrame) -> DataFrame:
    """Duplicate groups, the older half of the id range being the snapshot that the newer half arrives at."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = 0 if low is None else (low + high) // 2
    older = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return exact_dedup.duplicate_groups(docs.where(older), docs.where(~older))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: four-word shingles, up to four different bits."""
    groups = simhash.near_groups(read_table(spark, root, "documents"), shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mix_levels() -> dict[str, Column]:
    """Domain, language and source of a document; four domains of sources stand for missing domain names."""
    return {"domain": F.pmod(F.crc32("source"), F.lit(4)), "lang": F.col("lang"), "source": F.col("source")}


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Half of the corpus's tokens, mixed to equal domains and weighted languages, in up to two epochs."""
    docs = read_table(spark, root, "documents")
    mixed = mixing.mix(docs, mix_levels(), {"lang": LANGUAGE_WEIGHTS}, share=0.5, max_epochs=2)
    return mixed.select("doc_id", "lang", "source", "epoch", mixing.count_words("text").alias("n_words"))


def byte_bpe_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and checksums of every document's byte-level BPE ids and of the text decoded from them."""
    with small_batches(spark):
        return encoded(spark, read_table(spark, root, "documents")).drop("ids")


def encoded(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token ids of every document with checksums of the ids and of their decoded bytes.

    The ids are stored before they are decoded, so that a task needs one Python
    process at a time and not one for each direction.
    """
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = stored(docs.select("doc_id", byte_bpe.encode(spark, "text", ranks).alias("ids")), "byte-bpe-ids")
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(spark, "ids", ranks), 256).alias("decoded_sha256"),
        "ids",
    )


def token_files_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' word-BPE ids to token files and describe what is read back."""
    definition = tokenizer_file("word_bpe_49k.json").decode()
    read = token_files.read_tokens(token_files.write_tokens(read_table(spark, root, "documents"), definition, end_id=2))
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and describe the records that are read back."""
    records = warc.read_records(warc.write_archive(read_table(spark, root, "pages"), revisit_bytes=100))
    payload = F.col("payload").isNotNull()
    return records.select(
        F.col("id").alias("page_id"),
        F.when(payload, F.length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(payload, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, in whole steps of 1/64."""
    rows = read_table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = rows.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").alias("id"), vector.alias("vector"))
    return ball_tree.top_k(vectors, vectors.where("id % 20 = 0"), k=20)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every page."""
    return read_table(spark, root, "pages").select("page_id", "url", page_text.visible_text("html").alias("text"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them."""
    docs = read_table(spark, root, "documents")
    held_out = _remainder(7) == 2
    model = katz.learn(docs.where(~held_out))
    scores = katz.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return phrases.collocations(read_table(spark, root, "documents"))


def piece_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and checksums of every document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, root, "documents")
    ids = docs.select("doc_id", sentence_pieces.encode(spark, "text", model).alias("ids"))
    digests = ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(sentence_pieces.decode(spark, "ids", model), 256).alias("decoded_sha256"),
    )
    with small_batches(spark):
        return stored(digests, "piece-tokens")


def target_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark texts."""
    return resampling.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), percent=10, longest=1, seed=2024)
