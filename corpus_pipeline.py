"""Prepares a corpus for training: from raw documents to token digests, in five stages.

Each stage takes the session, the documents that the stage before it returned and the
folder of tables, and returns documents.  Between stages the documents are written to the
shared folder and read again, so a stage starts from files, not from a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.llm.byte_pairs import read_tokenizer, token_round_trip
from wattline.llm.common import read_documents, stored
from wattline.llm.mixture import mixed_documents
from wattline.llm.pseudonyms import pseudonymised
from wattline.llm.quality_model import good_documents, read_labels
from wattline.llm.simhash import without_near_duplicates


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return good_documents(docs, read_labels(spark, base_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group with close SimHash fingerprints."""
    return without_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms of the same format."""
    return pseudonymised(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats documents of small sources until the mixture has its target weights."""
    return mixed_documents(docs)


def encode_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encodes every text and reports token counts and digests."""
    return token_round_trip(docs, read_tokenizer())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mixture", mix_sources),
    ("byte-pair encoding", encode_text),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder of tables."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
