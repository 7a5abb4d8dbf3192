"""From raw documents to training sequences.

Each stage takes the documents that the one before has kept, and its result is
written as Parquet before the next one reads it, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontaminate, lines, packing, simhash, tokens, toxicity
from cartwheel.session import work_path
from cartwheel.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.5; the terms are learned from the table of labels."""
    terms = toxicity.learn_from(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.with_score(docs, terms, name="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without chunks of lines that stand in earlier ones; those left without text go."""
    cut = lines.line_dedup(docs)
    return _sized(docs, cut.where("n_removed = 0 OR n_removed < n_lines"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; those mostly made of them go."""
    return _sized(docs, decontaminate.decontaminate(docs, read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4,096 tokens, with their token ids."""
    return packing.pack(docs, tokens.tokenizer_json(tokens.default_tokenizer()))


def _sized(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` with ``n_chars`` as the texts are now."""
    size = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars") if "n_chars" in docs.columns else None
    return changed.select(*[size if c == "n_chars" else F.col(c) for c in docs.columns])


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    root = work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
