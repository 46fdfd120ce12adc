"""The corpus operations applied to whole tables of a folder, with the parameters used in production.

Each job takes (spark, table_dir). Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names; every machine must have it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilake.llm import (
    alignment,
    decontamination,
    jaccard_join,
    lattice_dedup,
    mixing,
    neighbours,
    packing,
    paragraph_dedup,
    pii,
    token_counts,
    token_files,
    toxicity,
)
from agrilake.llm.tables import read_table
from agrilake.sources.storage import work_dir, written

# Tokens a training sequence holds.
SEQUENCE_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words the training mix takes of each document, sources weighted 5, 2, 1 in turn.

    The mix is half as large again as the corpus; no document is taken more than twice.
    """
    mixed = mixing.mix(read_table(spark, table_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def packed_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2,048 tokens, with a checksum of their ids."""
    docs = read_table(spark, table_dir, "documents")
    pieces = written(packing.cut_pieces(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.place_pieces(digests, SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    counted = token_counts.prefix_counts(read_table(spark, table_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    n_tokens = token_counts.total_tokens(F.col("counts"))
    return counted.select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > SEQUENCE_TOKENS).alias("over_limit")
    )


def token_file_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and give each document's place and checksum."""
    path = work_dir(spark, "token_files", uuid.uuid4().hex)
    docs = read_table(spark, table_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    digests = token_files.read_token_files(spark, path).select(
        "part",
        "segment",
        "doc_id",
        "place",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
    placed = digests.join(token_files.segment_starts(spark, path), ["part", "segment"])
    return placed.select("doc_id", (F.col("segment_start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def similar_document_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % equal four-word shingles."""
    return jaccard_join.similar_documents(read_table(spark, table_dir, "documents"), words=4, percent=85)


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document by a model fitted on two thirds of the labels; the rest are held out.

    A document is held out by the checksum of its id, so held-out accuracy can be measured later.
    """
    docs = read_table(spark, table_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, table_dir, "labels").where(~held_out)
    score = toxicity.toxicity_score(F.col("text"), toxicity.fit(docs, labels))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by id."""
    vectors = read_table(spark, table_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def similar_vector_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of at least 0.9."""
    return lattice_dedup.similar_vectors(read_table(spark, table_dir, "embeddings"), cosine=0.9)


def personal_data(spark: SparkSession, table_dir: str) -> DataFrame:
    """Personal data of every document: counts and a checksum of the certain spans, and all spans."""
    found = pii.with_spans(read_table(spark, table_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        of_kind = F.filter("certain_spans", lambda span: span["kind"] == pii.KINDS.index(kind))
        return F.size(of_kind).cast("long").alias(f"n_{kind}")

    digest = F.sha2(pii.listed(F.col("certain_spans")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, pii.KINDS), digest, pii.listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Passages that repeat across or within documents, and where each stands first."""
    return paragraph_dedup.repeated_passages(read_table(spark, table_dir, "documents"))


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and the items they come from."""
    docs, items = read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark")
    found = decontamination.benchmark_passages(docs, items, words=10)
    n_hit = decontamination.hit_words(F.col("hit_edges"))
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def aligned_token_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual its linked tokens are in the corpus."""
    docs = read_table(spark, table_dir, "documents")
    found = alignment.aligned_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    # A group is never empty, so its bars count them.
    n_groups = (F.length("groups") - F.length(F.replace("groups", F.lit("|")))).cast("long")
    rows = written(found.select("doc_id", "n_a", "n_b", n_groups.alias("n_groups"), digest.alias("groups_sha256"), "links"))
    return alignment.scored_links(rows).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
