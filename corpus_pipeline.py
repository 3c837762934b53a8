"""Pipeline that turns raw documents into token files for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns.
"""

import argparse
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import jobs
from tillhouse.llm.decontamination import ContaminationDetector
from tillhouse.llm.language import filter_known_languages
from tillhouse.llm.mixing import SourceMixer
from tillhouse.llm.shards import prepare_folder
from tillhouse.llm.simhash import NearDuplicateGroups
from tillhouse.llm.stages import (
    fingerprint_files,
    checkpoint_durable_stage,
    checkpoint_stage,
    stored,
)
from tillhouse.session import build_session
from tillhouse.sources.feeds import table_path
from tillhouse.sources.location import Location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any language labelled in ``docs``."""
    return filter_known_languages(docs, jobs.train_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return NearDuplicateGroups(docs, shingle_words=3, distance=3).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return ContaminationDetector(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    ).clean_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero, one or two times."""
    mixer = SourceMixer(docs)
    return mixer.mixed(jobs.build_mix_plan(mixer))


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write token files and return each written document's offset, length and checksum."""
    return jobs.compute_token_digests(docs, out)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run_stages(
    spark: SparkSession, sf_dir: str, out: str | None = None, work: str | None = None
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each stage's name and materialized result on completion. Arguments match :func:`run`."""
    if out:
        prepare_folder(spark, out)
    input_paths = [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    checkpoint_dir = (
        Location(spark, work) / fingerprint_files(spark, input_paths) if work else None
    )

    docs = jobs.read_table(spark, sf_dir, "documents")
    *selection_stages, (final_name, encode) = STAGES
    for name, stage_fn in selection_stages:
        build = partial(stage_fn, spark, docs, sf_dir)
        docs = (
            checkpoint_durable_stage(checkpoint_dir / name, build)
            if checkpoint_dir
            else checkpoint_stage(spark, build)
        )
        yield name, docs
    yield final_name, stored(encode(spark, docs, sf_dir, out))


def run(
    spark: SparkSession, sf_dir: str, out: str | None = None, work: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet.

    Token files are written to ``out``, or to a temporary directory that lasts for the lifetime of
    the application. If ``out`` already holds completed output, the run fails before any stage
    starts. If ``work`` is given, stage checkpoints are persisted there, and a later run on the same
    input files resumes after the last completed stage. Use a new ``work`` directory after changing
    a stage.
    """
    *_, (_, tokens_df) = run_stages(spark, sf_dir, out, work)
    return tokens_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print the document count after each stage."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token files.")
    parser.add_argument(
        "--source", required=True, help="holds documents and benchmark as Parquet"
    )
    parser.add_argument("--out", required=True, help="the folder for the token files")
    parser.add_argument(
        "--work", help="keeps each stage's result, so that a stopped run can go on"
    )
    args = parser.parse_args(argv)
    for name, stage_df in run_stages(build_session(), args.source, args.out, args.work):
        print(f"{name}: {stage_df.count():,} documents", flush=True)


if __name__ == "__main__":
    main()
