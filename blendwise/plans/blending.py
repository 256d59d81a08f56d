"""Blending queries over a folder of input tables.

Each function takes ``(spark, tables_dir)`` plus keyword parameters and returns
a DataFrame.  Configuration is validated first, on the small config tables
alone; the score dump is only scanned for valid products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendwise.operators import blend as B
from blendwise.operators.config import Config, require_valid_product
from blendwise.operators.config_checks import rejections, resolved_strategy
from blendwise.runtime import fresh_dir
from blendwise.sources.catalog import catalog_ids, catalog_quality, seed_catalog
from blendwise.sources.scores import INGESTED, USABLE, ingest_scores, score_quality
from blendwise.sources.tables import Tables

DEFAULT_PRODUCT = "sim_song_a"


def blend_inputs(spark: SparkSession, tables_dir: str, products: list[str] | None = None,
                 cfg: Config | None = None) -> B.BlendInputs:
    t = Tables(spark, tables_dir)
    cfg = cfg or Config.from_tables(t)
    return B.BlendInputs.build(cfg, t.catalog_lines, t.score_entries, products)


def strategy_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid product and strategy model: weight, total weight, whether it
    counts, and the input and output key prefixes."""
    return resolved_strategy(Tables(spark, tables_dir))


def config_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected product and experiment with each reason."""
    return rejections(Tables(spark, tables_dir))


def blended_lists(spark: SparkSession, tables_dir: str, product: str | None = None,
                  k: int | None = B.DEFAULT_MAX_PER_SEED) -> DataFrame:
    """Served lists of one product, or of every valid product when ``product`` is None.

    A named product is checked first and rejected with ``ValueError`` before
    any score is read.
    """
    cfg = Config.from_tables(Tables(spark, tables_dir))
    if product is not None:
        require_valid_product(cfg, product)
    inputs = blend_inputs(spark, tables_dir, None if product is None else [product], cfg)
    return B.blend_products(inputs, k)


def blend_product(spark: SparkSession, tables_dir: str, product: str = DEFAULT_PRODUCT,
                  k: int = B.DEFAULT_MAX_PER_SEED) -> DataFrame:
    """One product's served lists: positive blended scores, top ``k`` per seed.

    This is the computation alone; ``publishing.refresh_product`` runs it as a
    job that also writes the dated snapshot and publishes the lists.
    """
    return blended_lists(spark, tables_dir, product, k)


def blend_all_products(spark: SparkSession, tables_dir: str,
                       k: int = B.DEFAULT_MAX_PER_SEED) -> DataFrame:
    """Served lists of every valid product, with one scan of the score dump."""
    return blended_lists(spark, tables_dir, None, k)


def seed_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each seed's best ``k`` served candidates per product."""
    return blend_all_products(spark, tables_dir, k).select(
        "product", "seed_id", "candidate_id", "score", "rank")


def global_score_sort(spark: SparkSession, tables_dir: str, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """All blended pairs of a product in ascending score order, with the ordinal.

    A global order is a range-partitioned sort; ``row_number`` over it needs
    one partition, so the ordinal is computed as the rank within a range
    partition plus the sizes of the preceding partitions, which keeps the
    sort distributed.
    """
    cfg = Config.from_tables(Tables(spark, tables_dir))
    require_valid_product(cfg, product)
    blended = B.blend(blend_inputs(spark, tables_dir, [product], cfg))
    from blendwise.operators.ordering import global_ordinal
    return global_ordinal(blended.select("seed_id", "candidate_id", "score"),
                          ["score", "seed_id", "candidate_id"], "ordinal")


def blend_explain(spark: SparkSession, tables_dir: str, product: str = DEFAULT_PRODUCT,
                  k: int = B.DEFAULT_MAX_PER_SEED) -> DataFrame:
    """Per served pair and counting model: weight, model score and contribution."""
    cfg = Config.from_tables(Tables(spark, tables_dir))
    require_valid_product(cfg, product)
    return B.contributions(blend_inputs(spark, tables_dir, [product], cfg), k).drop("product")


def catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty catalog ids per class, exactly as stored.

    They are written to a new folder, with the counts of repeated, empty and padded
    lines per class beside them, and returned as written.
    """
    out, lines = fresh_dir(spark, "catalog"), Tables(spark, tables_dir).catalog_lines
    ids = catalog_ids(lines)
    ids.write.parquet(f"{out}/ids")
    catalog_quality(lines).coalesce(1).write.json(f"{out}/quality")
    return spark.read.schema(ids.schema).parquet(f"{out}/ids")


def catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: repeated, empty and padded catalog lines."""
    return catalog_quality(Tables(spark, tables_dir).catalog_lines)


def score_dump_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed model scores from the raw dump, written with the quarantined rows
    beside them; returns the typed table as written."""
    out = fresh_dir(spark, "score-ingest")
    write_ingested(Tables(spark, tables_dir), out)
    return read_ingested(spark, out)


def write_ingested(tables: Tables, out: str) -> None:
    """Write the dump to ``out`` in one pass: typed rows in a folder per model, and the
    raw rows that cannot be used in a folder per reason."""
    (ingest_scores(tables.score_entries, tables.model_registry).hint("rebalance", "reason", "model_id")
     .write.mode("overwrite").partitionBy("reason", "model_id").parquet(out))


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The typed scores that :func:`write_ingested` wrote.  A blend takes them in place of
    ``score_entries`` and then reads its models' folders only."""
    return (spark.read.schema(INGESTED).parquet(out).where(F.col("reason") == USABLE)
            .select("model_id", "seed_id", "candidate_id", "score"))


def score_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: size and defects of its raw dump."""
    t = Tables(spark, tables_dir)
    return score_quality(t.score_entries, t.model_registry, seed_catalog(t.catalog_lines))


__all__ = [
    "blend_product", "blend_all_products", "seed_top_k", "global_score_sort", "blend_explain",
    "strategy_resolve", "config_validation", "catalog_load", "catalog_quality_report",
    "score_dump_ingest", "score_quality_report",
]


# -- reports on blended and served lists --------------------------------------

def product_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid product: catalog coverage, list lengths and capped seeds."""
    from blendwise.operators.reports import coverage
    return coverage(blend_inputs(spark, tables_dir))


def served_pair_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid product: self-recommendations and uncataloged candidates served."""
    from blendwise.operators.reports import served_pair_audit as audit
    return audit(blend_inputs(spark, tables_dir))


def top_recommended_candidates(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per product, the candidates in the most served lists."""
    from blendwise.operators.reports import top_candidates
    return top_candidates(blend_inputs(spark, tables_dir), n).select(
        "product", "candidate_id", "lists", F.col("rank").cast("int"))


def cold_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog ids that get no served list, with the reason."""
    from blendwise.operators.reports import cold_seeds as cold
    return cold(blend_inputs(spark, tables_dir))


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared pairs between each two counting models of a product."""
    from blendwise.operators.reports import model_agreement as agreement
    return agreement(blend_inputs(spark, tables_dir)).select(
        "product", "m1", "m2", "pairs_1", "pairs_2", "shared", "jaccard")


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of served scores per product."""
    from blendwise.operators.reports import score_quantiles
    return score_quantiles(blend_all_products(spark, tables_dir))


def arm_list_overlap(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Mean top-``k`` overlap of two experiment arms' served lists."""
    from blendwise.operators.experiments import arm_rows
    from blendwise.operators.reports import arm_overlap
    cfg = Config.from_tables(Tables(spark, tables_dir))
    arms = arm_rows(cfg)
    pairs = [(a[0], a[1], b[1], a[2], b[2]) for a in arms for b in arms
             if a[0] == b[0] and a[1] < b[1] and a[2] != b[2]]
    arm_pairs = spark.createDataFrame(
        pairs, "experiment string, arm_a int, arm_b int, product_a string, product_b string")
    products = sorted({p for r in pairs for p in r[3:]})
    served = B.blend_products(blend_inputs(spark, tables_dir, products, cfg), k)
    # Written once, as both arms' lists are read from it.
    path = fresh_dir(spark, "arm-lists")
    served.write.parquet(path)
    return arm_overlap(spark.read.schema(served.schema).parquet(path), arm_pairs, k)
