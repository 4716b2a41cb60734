"""Predefined queries that apply each operator to a whole table. Each takes `(spark, data_dir)`.

They return digests instead of long texts and id lists, so that two runs can be compared row by row. Vocabulary files
are read from the directory set by the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_string

from topicsieve.llm import bpe
from topicsieve.llm.chat import format_conversations, parse_conversations
from topicsieve.llm.decontamination import find_contamination
from topicsieve.llm.embedding_dedup import find_near_duplicate_vectors
from topicsieve.llm.language import identify_languages, train_language_model
from topicsieve.llm.main_text import extract_main_text
from topicsieve.llm.pieces import get_tokenizer_path
from topicsieve.llm.sharding import shard_documents
from topicsieve.llm.simhash import find_near_duplicates
from topicsieve.llm.token_shards import write_token_shards
from topicsieve.runtime.scratch import create_scratch_folder
from topicsieve.runtime.sizing import repartition_small_scan

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
WORD_LEVEL_VOCABULARY = "word_bpe_49k.json"

END_OF_DOCUMENT_ID = 2
N_SHARDS = 40
RECORD_HEADER_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    return encode_and_decode(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    ).drop("token_ids")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Round-trip documents through BPE, returning the columns of `encode_documents` plus the packed `token_ids`."""
    return bpe.encode(
        docs, get_tokenizer_path(BYTE_LEVEL_VOCABULARY), packed=True, and_decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "token_ids",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and the minimum id in its connected component.

    Documents are linked if their fingerprints are within a Hamming distance of 4.
    """
    grouped = find_near_duplicates(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )
    return grouped.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 40 shards of equal row counts, co-locating duplicate texts where capacity allows.

    `law` is the balancing criterion. `grown_shard` is null because adding a shard would require a full reshard.
    """
    return shard_documents(
        read_table(spark, data_dir, "documents"), N_SHARDS
    ).selectExpr(
        "doc_id",
        f"n_bytes + {RECORD_HEADER_BYTES} AS size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` third of the documents."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def is_held_out() -> Column:
    """Return whether a document is in the third excluded from language model training. False for a null id."""
    return expr("crc32(binary(string(doc_id))) % 3 <=> 1")


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each one's start offset, length and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(WORD_LEVEL_VOCABULARY)
    shards = write_token_shards(
        docs, create_scratch_folder(spark), tokenizer_path, END_OF_DOCUMENT_ID
    )
    return shards.documents(packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the parsed turns and the text selected by the loss mask.

    A digest cannot be merged from partial results, so the turns are repartitioned by conversation before formatting.
    """
    parts = parse_conversations(
        format_conversations(turns.repartition("conv_id"))
    ).selectExpr(
        "conv_id",
        "struct(part IS NULL, part) AS place",
        "size(turns) AS n_turns",
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS listing",
        "array_join(loss_texts, '') AS loss",
        "length(formatted) AS formatted_chars",
        "n_escaped",
    )
    sums = (
        F.sum(name).alias(name) for name in ("n_turns", "formatted_chars", "n_escaped")
    )
    sorted_parts = expr(
        "sort_array(collect_list(struct(place, listing, loss))) AS parts"
    )
    return (
        parts.groupBy("conv_id")
        .agg(sorted_parts, expr("sum(length(loss)) AS loss_chars"), *sums)
        .selectExpr(
            "conv_id",
            "n_turns",
            "sha2(array_join(parts.listing, ''), 256) AS turns_sha256",
            "loss_chars",
            "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
            "formatted_chars",
            "n_escaped",
        )
    )


def measure_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a count and digest of the matching items."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label links at a cosine threshold of 0.98, its group, and whether to keep it."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    )
