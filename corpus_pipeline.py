"""Convert raw documents into packed training sequences: ``python corpus_pipeline.py DATA_DIR OUT_DIR``."""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession

from cohortforge.llm import stages
from cohortforge.llm.queries import read_documents
from cohortforge.session import LOCAL_DIR_ENV_VAR, build_session, store

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.cut_repeated_lines),
    ("near_dedup", stages.keep_one_of_near_copies),
    ("mixing", stages.mix_to_weights),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``.

    Each stage's output is materialised as Parquet in shared storage, so losing an executor doesn't recompute it.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "out_dir", help="gets the table sequences, which must not exist yet"
    )
    arguments = parser.parse_args()
    os.environ.setdefault(LOCAL_DIR_ENV_VAR, f"{arguments.out_dir}/scratch")
    run(build_session(), arguments.data_dir).write.parquet(
        f"{arguments.out_dir}/sequences"
    )
