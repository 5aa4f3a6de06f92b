"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and is materialized before the next one starts. All stages except the
last return rows of the ``documents`` table. See the operator docstrings for how null, empty, very long and duplicate
rows are handled. Extra columns are preserved until packing, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.language_id import fit_language_model, filter_by_language
from tillbook.llm.mixing import plan_mix
from tillbook.llm.packing import assemble_sequences, pack_documents
from tillbook.llm.queries import SOURCE_WEIGHTS
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.operators.staging import stage
from tillbook.session import build_session
from tillbook.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    return filter_by_language(docs, fit_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the longest in each group."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, with at most three copies per document."""
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces of 1024-token sequences that each preserve the source mix.

    Each piece includes its token ids and their CRC32 checksum.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="folder that holds documents.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="new Parquet folder for the sequences",
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus-pipeline"), args.data)).write.parquet(
        args.output
    )
