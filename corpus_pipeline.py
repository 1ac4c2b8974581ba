"""A text corpus made ready for training, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept. ``run`` writes every stage's result to the shared work
folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontaminate, language_model, line_dedup, ngram_join, sentencepieces
from starloom.llm.texts import bounded_broadcast, row_id, saved
from starloom.sources.tables import TableSet


def reject_junk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds too surprising."""
    trusted = TableSet(spark, tables_dir)["labels"].where("quality = 1")
    judged = language_model.judge(docs.withColumn("doc_id", row_id()), trusted)
    junk = saved(judged.where("not kept").select(F.col("doc_id").alias("_junk")), "junk")
    return docs.join(bounded_broadcast(junk, language_model.BROADCAST_IDS), row_id() == F.col("_junk"), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete runs of lines that stand earlier in the corpus."""
    return line_dedup.dedup_lines(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.one_per_class(docs)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, TableSet(spark, tables_dir)["benchmark"])


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode each text, ready to train on."""
    return sentencepieces.encode(docs, sentencepieces.default_model())


STAGES = [
    ("quality classifier", reject_junk),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = TableSet(spark, tables_dir)["documents"]
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
