"""From raw documents to training sequences, stage by stage.

``run(spark, tables_dir)`` reads the ``documents`` table and applies
:data:`STAGES` in order. Each stage is a function of ``(spark, documents,
tables_dir)``. Its result is written as Parquet to the shared work folder and read
again for the next one, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsmith.llm.decontamination import drop_contaminated
from feedsmith.llm.packing import packed_documents
from feedsmith.llm.personal_data import redact_personal_data
from feedsmith.llm.quality_rules import keep_good_documents
from feedsmith.llm.simhash_groups import keep_one_of_each_group
from feedsmith.session import materialize
from feedsmith.tables import read_table


def quality_rules(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return keep_good_documents(documents)


def near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(documents)


def decontamination(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the ``benchmark`` table."""
    return drop_contaminated(documents, read_table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_personal_data(documents)


def packing(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents, with their ids, placed in training sequences."""
    return packed_documents(documents)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed training sequences of the ``documents`` table in ``tables_dir``."""
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return documents
