"""Pipeline that turns raw documents into token files for training.

Each stage reads the previous stage's full output from a Parquet table in the shared folder, so losing an executor
recomputes at most part of one stage. The first four stages preserve the input columns, regardless of their names.
Every stage returns an empty table for empty input, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftlab.cli import main
from liftlab.llm.decontamination import without_contaminated
from liftlab.llm.jobs import language_model, read_table, token_checksums
from liftlab.llm.languages import filter_known_languages
from liftlab.llm.mixing import sample_mix
from liftlab.llm.simhash import remove_near_duplicates
from liftlab.llm.token_shards import TokenShards
from liftlab.llm.workspace import create_scratch_folder, written


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are unlikely to be in any of the labelled languages.

    This includes texts whose per-byte surprisal under every language is twice that of its training examples. Ties
    between two languages are kept. Only the text is evaluated, so duplicates and rows with no label or id are kept too.
    """
    return filter_known_languages(docs, language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group, ordering null ids last.

    Null and empty texts form a single group. Exact duplicate rows are reduced to one.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the words overlap with the benchmark.

    Null and empty texts are kept. Rows are evaluated independently, including duplicates and rows with a null id.
    """
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, flattening the distribution of sources, languages and topics.

    A null source or language is its own category. Rows with the same id and text share one random draw.
    """
    return sample_mix(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token files, then read them back to report each document's position and checksum.

    A null or empty text yields only the end token. Rows with a null id are written last, and duplicates are kept.
    """
    return token_checksums(TokenShards.write(docs, output))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's report.

    Token files are written to ``output``, which must be empty, or to the shared scratch space by default.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    *filter_stages, (last_name, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = written(stage(spark, docs, sf_dir), scratch_dir / name)
    return written(last_stage(spark, docs, sf_dir, output), scratch_dir / last_name)


if __name__ == "__main__":
    main(jobs={"run": run})
