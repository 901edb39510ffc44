"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads what the stage before it wrote, and a run that is given
the folder of a stopped one goes on after its last finished stage: documents of poor quality go, one document of each group
of near duplicates stays, passages that an earlier document holds are cut
out, and what is left is tokenised and packed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from evfleet.llm import near_duplicates, packing, quality, repeated_passages
from evfleet.sources.tables import fresh_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeated_passages.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def finished_stages(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where the result of each finished stage lies."""
    try:
        return {r.stage: r.path for r in spark.read.schema("stage string, path string").json(f"{folder}/finished").collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again.

    ``folder``, on storage that all executors share, holds the results of one
    run over one input. Stages that are finished there are not repeated.
    Without it, the run gets a new folder under the shared one.
    """
    folder = (folder or fresh_dir(spark, "corpus")).rstrip("/")
    finished = finished_stages(spark, folder)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in finished:
            finished[name] = f"{folder}/{name.replace(' ', '-')}-{uuid.uuid4().hex[:8]}"
            stage(spark, docs, sf_dir).write.option("compression", "zstd").parquet(finished[name])
            entry = spark.createDataFrame([(name, finished[name])], "stage string, path string")
            entry.coalesce(1).write.mode("append").json(f"{folder}/finished")
        docs = spark.read.parquet(finished[name])
    return docs
