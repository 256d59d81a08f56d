"""From raw documents to training ids: five stages, each a Spark job on all its predecessor kept.

A stage takes the session, the documents and the folder of the tables, and
returns a DataFrame; all but the last keep the columns of ``documents``.  Each
result is written as Parquet before the next stage reads it, so a lost executor
costs a stage at most the tasks it had there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendwise.llm import jaccard_join, line_dedup, mixing, pieces, quality, queries
from blendwise.llm.columns import stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the learned quality; the others go."""
    scored = quality.with_score(docs, queries.quality_ranking(spark, docs, sf_dir))
    return scored.where(F.col(scored.columns[-1]) >= 0.7).select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Long lines that five or more documents share stay in one of them only; ``n_chars`` follows the text."""
    cleaned = line_dedup.drop_shared_lines(docs).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return jaccard_join.one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in the proportions 3, 1, 2 in turn, 150% of the words, each source twice at most."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, (3, 1, 2)), share=1.5, max_epochs=2)


def encoded_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document of the mix, checked by decoding them."""
    return pieces.encode_texts(docs, queries.piece_model()).select("doc_id", "source", "pieces", "restored")


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", without_shared_lines),
    ("near-copy join", one_of_near_copies),
    ("source mix", mixed_sources),
    ("piece encoding", encoded_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table in ``sf_dir``."""
    docs = queries.documents_of(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
