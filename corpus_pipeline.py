"""From raw documents to packed training sequences, one stored table per stage."""

from pyspark.sql import DataFrame, SparkSession

from tracelake.llm import stages
from tracelake.llm.tables import stored

STAGES = [
    ("language", stages.keep_known_languages),
    ("boilerplate", stages.drop_boilerplate),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_contaminated),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; returns the pieces of the sequences."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, sf_dir), name)
    return documents
