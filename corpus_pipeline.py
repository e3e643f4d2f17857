"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is stored before the next one starts,
so a lost executor or a stopped run costs one stage at most.

Documents have ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; further columns, whatever their
names, stay up to the last stage. Null and empty texts fail the quality rules. Repeated rows are
near-duplicates of each other. A null ``lang`` or ``source`` counts as a language or source that isn't
known. No documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import mixing, packing, personal_data, quality, simhash
from sluice.session import stored
from sluice.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short, repetitive or unlike any language of the corpus."""
    return quality.keep_good(docs, quality.learn_references(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters again."""
    clean = personal_data.redact_documents(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some twice, so that sources reach their target shares."""
    return mixing.mixed_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences: one row per piece with its token ids."""
    return packing.pack(stored(packing.token_pieces(docs, packing.read_tokenizer()), "pieces"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
