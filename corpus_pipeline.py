"""Raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` with the rows that the stage
before it kept, and its result is written before the next stage reads it.
All stages but the last return the columns of ``documents``.

``doc_id`` names a document and must not repeat or be null; every other column may be null,
and extra columns pass through all stages but the last.  Null texts count as
empty, texts are read whole however long they are, and an empty table gives
an empty result in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import language, mixing, queries, simhash
from roadpulse.llm.storage import small_batches, stored
from roadpulse.session import read_table

# Clean prose of a learned language scores over 0.4, even in short texts.
MIN_LANGUAGE_SCORE = 0.1


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, null texts included, and those that resemble no learned language.

    Documents with a null ``lang`` teach nothing but are judged like all others.
    """
    found = language.identify_language("text", queries.learned_profiles(docs))
    rows = docs.withColumn("found_language", found)
    return rows.where((F.col("found_language.lang_pred") != language.UNKNOWN) & (F.col("found_language.score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest document, by largest id, of each group of identical texts; null and empty texts are one group."""
    dropped = queries.repeated_texts(docs).where("not kept").select("doc_id")
    return docs.join(stored(dropped, "dropped").hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the oldest document, by smallest id, of each near-duplicate group; texts without words are one group."""
    groups = simhash.near_groups(docs, shingle_words=4, max_distance=4)
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(stored(dropped, "dropped").hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix three quarters of the tokens to the target weights, without repeating documents.

    Null languages and sources are nodes of their own, and texts without words are never taken.
    """
    weights = {"lang": queries.LANGUAGE_WEIGHTS}
    return mixing.mix(docs, queries.mix_levels(), weights, share=0.75, max_epochs=1).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of each document, with checksums of ids and decoded text; a null text has no ids."""
    return queries.encoded(spark, docs)


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources to target weights", mixed_sources),
    ("byte-level BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with small_batches(spark, rows=200):
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
