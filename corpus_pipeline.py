"""Corpus pipeline: filter, deduplicate, tokenize and pack documents into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from deskcast.llm import stages
from deskcast.llm.corpus import read_corpus_table

STAGES: list[tuple[str, stages.Stage]] = [
    ("language_id", stages.keep_known_languages),
    ("quality_classifier", stages.keep_good_quality),
    ("simhash_near_dedup", stages.keep_first_of_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Returns one row per packed chunk."""
    return stages.run_stages(
        spark, STAGES, read_corpus_table(spark, sf_dir, "documents"), sf_dir
    )
