"""Corpus preprocessing pipeline: language filtering, near-deduplication, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents` and `benchmark` tables. Every stage
except the last is a filter that returns a subset of its input rows unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from topicsieve.llm.decontamination import drop_contaminated
from topicsieve.llm.language import filter_by_language_score, train_language_model
from topicsieve.llm.queries import read_table, encode_and_decode
from topicsieve.llm.simhash import drop_near_duplicates
from topicsieve.runtime.scratch import create_scratch_folder
from topicsieve.runtime.sizing import repartition_small_scan


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents scoring below 0.5 for every language.

    Texts that are null, contain no letters or use an unknown script are dropped. A null `lang` does not exclude a row,
    and duplicate rows are either all kept or all dropped.
    """
    docs = repartition_small_scan(docs)
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each connected component of near duplicates.

    Documents are linked when their SimHashes over four-word shingles are within a Hamming distance of 4. Texts with no
    words form a single component, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(repartition_small_scan(docs), shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by benchmark 13-grams.

    Texts with no words are kept, and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        repartition_small_scan(docs), read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed byte-level BPE token ids, with digests of the ids and the decoded text.

    A null text produces no token ids.
    """
    return encode_and_decode(repartition_small_scan(docs))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the cluster's shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
