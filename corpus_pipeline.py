"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written to the session's shared folder before the next one reads it. Run it with

    corpus_pipeline.run(spark, "/data/corpus")

where the folder holds ``documents.parquet`` and ``labels.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm import packing, repeats, simhash, toxicity
from airlens.llm.common import tokenizer_file
from airlens.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the network, learned from the labelled ones, doesn't find toxic."""
    network = toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_documents(docs, network).where("predicted = 0").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-identical texts."""
    groups = simhash.near_duplicates(docs)
    first = groups.where("doc_id = component_id OR doc_id IS NULL").select("doc_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; all other text stays exactly as it is."""
    left = repeats.remove_repeats(docs)
    text = F.coalesce("rest", "document.text")
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return left.select(*(changed.get(name, F.col("document")[name]).alias(name)
                         for name in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document, with its token ids, in training sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [("toxicity", drop_toxic), ("near-duplicates", drop_near_duplicates),
          ("repeated passages", drop_repeats), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; see ``pack`` for the result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
