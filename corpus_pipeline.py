"""From raw documents to packed training sequences.

Abusive documents go, one document of each group of near-duplicates stays, personal data is
redacted, sources are mixed to their weights, and what is left is packed. Each stage is written
before the next one reads it, so a lost executor repeats at most one stage.

Run it with ``run(spark, folder)``; the folder holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrilake.llm import jaccard_join, mixing, packing, pii, queries, toxicity
from agrilake.llm.tables import read_table
from agrilake.sources.storage import written

# Documents with at least this score are rejected.
REJECTED_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject. Null and empty texts stay."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < REJECTED_SCORE)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group that shares 80 % of five-word shingles.

    Of rows that repeat a ``doc_id``, one stays. Rows without one all stay.
    """
    groups = jaccard_join.similar_documents(docs, words=5, percent=80)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    named = docs.join(kept, F.col("doc_id") == F.col("_kept"), "left_semi")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    named = named.select(F.struct("*").alias("doc"), first.alias("place")).where("place = 1").select("doc.*")
    return named.union(docs.where("doc_id is null"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in ``text`` replaced by its kind; ``n_chars`` follows.

    Null and empty texts and repeated rows stay as they are.
    """
    found = docs.withColumn("text", pii.without_personal_data(F.col("text")))
    if "n_chars" in docs.columns:
        size = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        found = found.withColumn("n_chars", size.cast(docs.schema["n_chars"].dataType))
    return found


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it: not at all, once or twice.

    Rows that repeat a ``doc_id`` are taken alike. Rows without one are taken once.
    """
    copies = mixing.mix(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_doc")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies, F.col("doc_id") == F.col("_doc"))
    taken = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)
    return taken.union(docs.where("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids with their places in sequences of 2,048 tokens."""
    tokenizer = queries.tokenizer_file("byte_bpe_50k.json")
    return packing.place_pieces(written(packing.cut_pieces(docs, tokenizer, queries.SEQUENCE_TOKENS)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
