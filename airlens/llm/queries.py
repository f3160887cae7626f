"""One query per training-data operator, applied to the stored tables of a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import (alignment, byte_bpe, exact_search, licences, multi_index, packing, quality,
                         repeats, sharding, simhash, token_counts, toxicity, whitening)
from airlens.llm.common import tokenizer_file


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document and whether they exceed a context of 4,096."""
    return token_counts.count_tokens(_table(spark, folder, "documents"),
                                     tokenizer_file("piece_bpe_32k.model"))


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded to ids and decoded again, as digests that show it unchanged."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, folder, "documents"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that earlier documents hold."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).select(
        "document.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-identical texts that each document belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones not held out."""
    documents = _table(spark, folder, "documents")
    network = toxicity.learn(documents, _table(spark, folder, "labels"))
    return toxicity.score_documents(documents, network).select(
        "document.doc_id", toxicity.is_held_out("document.doc_id").alias("held_out"),
        "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, none over 64 MB of text."""
    return sharding.assign_shards(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty near neighbours for every twentieth vector."""
    return multi_index.nearest_neighbours(_table(spark, folder, "embeddings"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest whole-number inner products for every fiftieth vector."""
    return exact_search.top_products(_table(spark, folder, "embeddings"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of a document that states a licence, with its family."""
    return licences.find_licences(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in each document."""
    return alignment.align_documents(
        _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model")).select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from labels not held out."""
    def held_out(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))
    documents = _table(spark, folder, "documents")
    model = quality.learn(documents, _table(spark, folder, "labels").where(~held_out("doc_id")))
    return quality.score_documents(documents, model).select(
        "document.doc_id", held_out("document.doc_id").alias("held_out"), "score", "predicted")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest uncorrelated components of every embedding.

    ``deviation`` is null where the exact value doesn't fit 64 bits.
    """
    return whitening.whiten(_table(spark, folder, "embeddings")).withColumn(
        "deviation", F.col("deviation").try_cast("long"))
