"""Corpus queries: functions of a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blendwise.llm import (
    exact_dedup,
    jaccard_join,
    languages,
    licenses,
    line_dedup,
    merkle,
    mixing,
    packing,
    pieces,
    quality,
    search,
    sharding,
)
from blendwise.llm.columns import ascii_lower, n_words, text_of


def documents_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, which document of equal text stays and how many share the text."""
    return exact_dedup.exact_copies(documents_of(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words a mix of 150% of the corpus takes, sources weighing 3, 1, 2 in turn."""
    docs = documents_of(spark, tables_dir)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, (3, 1, 2)), share=1.5, max_epochs=2)
    return (mixing.with_copies(docs, plan)
            .select("doc_id", n_words("text").alias("size"), "mix.*")
            .withColumn("taken", F.col("size") * F.col("copies")).drop("copies"))


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in 24 shards of near equal bytes, equal texts together."""
    return (sharding.assign_shards(documents_of(spark, tables_dir), 24)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it has, loses as shared by 5 documents, and the digest of the rest."""
    cleaned = line_dedup.drop_shared_lines(documents_of(spark, tables_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", F.col("lines.total").alias("n_lines"),
                          F.col("lines.dropped").alias("n_dropped"),
                          F.sha2(text_of("text"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of 5-word shingles and its component of near copies."""
    return jaccard_join.near_copies(documents_of(spark, tables_dir))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return model.read()


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the piece ids of its text, and whether decoding them restores it."""
    encoded = pieces.encode_texts(documents_of(spark, tables_dir).select("doc_id", "text"), piece_model())
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", "restored")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that carry a license notice, and which."""
    return licenses.scan_licenses(documents_of(spark, tables_dir), licenses.notices(spark))


def packed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 2,048 token ids with segment lengths and position resets."""
    ranks = packing.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return packing.pack_documents(documents_of(spark, tables_dir), ranks)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the ids, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_ranking(spark: SparkSession, documents: DataFrame, tables_dir: str) -> quality.Ranking:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.train(documents, labels.where(~held_out()))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, a quality score learned from labels of other documents."""
    docs = documents_of(spark, tables_dir).select("doc_id", "text")
    scored = quality.with_score(docs, quality_ranking(spark, docs, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def row_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its proof in the dataset's manifest, checked on rows of which a third lost their capitals."""
    docs = documents_of(spark, tables_dir)

    def leaf(text: Column) -> Column:
        return merkle.leaf_of(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    manifest = merkle.build_manifest(docs.select(
        merkle.tree_key(F.col("lang")).alias("tree"), "doc_id", leaf(F.col("text")).alias("leaf"),
        F.when(changed, leaf(ascii_lower(F.col("text")))).alias("altered")))
    return merkle.prove(manifest, manifest.leaves.withColumn("now", F.coalesce("altered", "leaf")), "now")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each benchmark item, the 20 documents that share most with it."""
    return search.search(documents_of(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its language as told by compression; a fifth of the documents are not learned from."""
    docs = documents_of(spark, tables_dir)
    apart = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages.with_language(docs, languages.learn(docs.where(~apart)))
    return found.select("doc_id", F.coalesce(apart, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
