"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before has kept, written as Parquet
and read again, and its decisions take effect: toxic documents go, one document of each
group of near copies stays, test passages are cut out, personal values become
pseudonyms, and the rest is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kurano.llm import jobs
from kurano.session import work_area
from kurano.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("near_duplicates", jobs.keep_one_of_each_group),
    ("decontamination", jobs.remove_benchmark_passages),
    ("pseudonyms", jobs.pseudonymise_personal_values),
    ("packing", jobs.pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the packed pieces."""
    area = work_area(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{area}/{name}")
        docs = spark.read.parquet(f"{area}/{name}")
    return docs
