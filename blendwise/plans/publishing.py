"""The daily job and the serving-store queries around it.

``daily_refresh`` is the production entry point: validate the configuration,
blend every valid product in one plan, write each product's dated snapshot,
publish the served lists into a new version of the serving table and return
what the store serves at the publish time.  Every step can be rerun: the
snapshot overwrites its (product, date) folders, and a publish that already took
effect is not repeated, so a run stopped anywhere and started again with the same
arguments ends in the same state as one clean run.  A run repeated with other
data, such as a corrected dump, replaces what the first attempt published.

The work folder (snapshots and serving versions) is an argument; the
``(spark, tables_dir)`` query functions use a fresh folder under the shared
work folder of the session.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendwise.functions.keys import member_text
from blendwise.operators import blend as B
from blendwise.operators import serving as S
from blendwise.operators import snapshots as N
from blendwise.operators.config import Config, output_prefix_of, require_valid_product
from blendwise.operators.ordering import rank_in_group
from blendwise.operators.serving_table import ServingTable
from blendwise.runtime import fresh_dir
from blendwise.sources.tables import SCHEMAS, Tables

# Defaults of the daily run: the run date, the publish time (epoch seconds,
# 2026-11-29 00:00 UTC) and the list lifetime.
RUN_DATE = dt.date(2026, 11, 29)
PUBLISH_TIME = 1_795_910_400
TTL_SECONDS = S.DEFAULT_TTL_SECONDS
DEFAULT_PRODUCT = "sim_song_a"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WorkFolders:
    """Where a run keeps its snapshots and serving versions."""

    root: str

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def serving(self) -> str:
        return f"{self.root}/serving"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "WorkFolders":
        """New folders for one run."""
        return cls(fresh_dir(spark, name))


def blended_pairs(inputs: B.BlendInputs) -> DataFrame:
    """Every blended pair with its output key and its place in the list (the snapshot's content)."""
    return B.with_key(B.with_place(B.of_catalog_seeds(B.mixed_scores(inputs), inputs)), inputs)


def stored_pairs(inputs: B.BlendInputs) -> DataFrame:
    """The blended pairs written once, for plans that read them more than once."""
    spark = inputs.entries.sparkSession
    path = fresh_dir(spark, "blended-pairs")
    # Sorted so, a file says each seed and key once.
    blended_pairs(inputs).sortWithinPartitions("product", "seed_id").write.parquet(path)
    return spark.read.parquet(path)


def write_daily_snapshots(spark: SparkSession, tables_dir: str, folders: WorkFolders,
                          run_date: dt.date = RUN_DATE, products: list[str] | None = None,
                          cfg: Config | None = None, instead: dict[str, DataFrame] | None = None) -> list[str]:
    """Validate, blend and snapshot every valid product (or ``products``);
    return the products written.

    Rejected products are logged and listed with their reasons in the run date's
    folder under ``folders.rejected``.
    """
    t = Tables(spark, tables_dir, instead)
    cfg = cfg or Config.from_tables(t)
    for p in products or []:
        require_valid_product(cfg, p)
    rejected = {item: sorted(reasons) for item, reasons in cfg.product_reasons().items()}
    for item, reasons in rejected.items():
        log.warning("product %s rejected: %s", item, ", ".join(reasons))
    if products is None:
        (spark.createDataFrame(sorted(rejected.items()), "product string, reasons array<string>").coalesce(1)
         .write.mode("overwrite").json(f"{folders.rejected}/run_date={run_date.isoformat()}"))
    valid = [p["product"] for p in cfg.valid_product_rows()]
    chosen = [p for p in valid if products is None or p in products]
    inputs = B.BlendInputs.build(cfg, t.catalog_lines, t.score_entries, chosen)
    N.write_snapshots(blended_pairs(inputs), folders.snapshots, run_date, chosen)
    return chosen


def served_from_pairs(pairs: DataFrame, k: int | None = B.DEFAULT_MAX_PER_SEED) -> DataFrame:
    """Served pairs of snapshot rows: positive scores, top ``k`` per seed."""
    return B.served_lists(pairs, k)


def publish_pairs(state: DataFrame, pairs: DataFrame, publish_time: int = PUBLISH_TIME,
                  ttl: int = TTL_SECONDS, k: int | None = B.DEFAULT_MAX_PER_SEED) -> DataFrame:
    """The serving table after publishing snapshot ``pairs``: every key with a
    pair is replaced by its served pairs (possibly none) expiring at T + ttl."""
    touched = pairs.select("key")
    new_rows = S.served_rows(served_from_pairs(pairs, k), publish_time, ttl)
    return S.replace_keys(state, touched, new_rows)


def publish_lists_of(table: ServingTable, pairs: DataFrame, products: list[str], run_date: dt.date,
                     publish_time: int = PUBLISH_TIME, ttl: int = TTL_SECONDS, k: int | None = B.DEFAULT_MAX_PER_SEED) -> None:
    """Publish the served lists of blended ``pairs`` (stored, as they are read more than once) into ``table``.

    A publish is told from another by its pairs, time and settings: a repeat changes
    nothing, while other lists for the same date take the place of the earlier ones.
    """
    row = F.xxhash64("key", "candidate_id", "score")
    content = pairs.agg(F.count(F.lit(1)), F.bit_xor(row), F.bit_xor(F.xxhash64(row))).first()
    table.publish(run_date, products, f"{publish_time} {ttl} {k} {' '.join(map(str, content))}", pairs,
                  S.served_rows(served_from_pairs(pairs, k), publish_time, ttl))


def publish_snapshots(spark: SparkSession, folders: WorkFolders, products: list[str], run_date: dt.date,
                      initial_state: DataFrame, publish_time: int = PUBLISH_TIME, ttl: int = TTL_SECONDS,
                      k: int | None = B.DEFAULT_MAX_PER_SEED) -> ServingTable:
    """Publish the written snapshots of ``products`` and ``run_date`` into the stored serving table.

    The table starts as ``initial_state`` if it has no version yet.
    """
    table = ServingTable(spark, folders.serving, initial_state)
    publish_lists_of(table, N.read_snapshots(spark, folders.snapshots, products, run_date), products, run_date,
                     publish_time, ttl, k)
    return table


def run_daily(spark: SparkSession, tables_dir: str, folders: WorkFolders,
              run_date: dt.date = RUN_DATE, publish_time: int = PUBLISH_TIME,
              ttl: int = TTL_SECONDS, k: int = B.DEFAULT_MAX_PER_SEED,
              initial_state: DataFrame | None = None, instead: dict[str, DataFrame] | None = None) -> DataFrame:
    """Validate, blend, snapshot and publish; return the committed serving table.

    The serving table starts as ``initial_state`` (by default the tables'
    ``serving_state``) if nothing was published yet.  ``instead`` names tables read
    from elsewhere, such as catalogs kept as text files or the dump of another day.
    """
    t = Tables(spark, tables_dir, instead)
    cfg = Config.from_tables(t)
    products = write_daily_snapshots(spark, tables_dir, folders, run_date, cfg=cfg, instead=instead)
    return publish_snapshots(spark, folders, products, run_date, initial_state if initial_state is not None else t.serving_state,
                             publish_time, ttl, k).read()


def refresh_product(spark: SparkSession, tables_dir: str, folders: WorkFolders, product: str,
                    run_date: dt.date = RUN_DATE, publish_time: int = PUBLISH_TIME,
                    ttl: int = TTL_SECONDS, instead: dict[str, DataFrame] | None = None) -> DataFrame:
    """The one-product job: reject an invalid product before any score is
    read, write its dated snapshot (every pair, uncapped), publish its served
    lists with the expiry, and return the served lists as published."""
    write_daily_snapshots(spark, tables_dir, folders, run_date, products=[product], instead=instead)
    publish_written_snapshot(spark, tables_dir, folders, product, run_date, publish_time, ttl)
    pairs = N.read_snapshot(spark, folders.snapshots, product, run_date)
    return served_from_pairs(pairs).select(*B.SERVED_COLUMNS)


def correct_products(spark: SparkSession, tables_dir: str, folders: WorkFolders, products: list[str],
                     run_date: dt.date = RUN_DATE, publish_time: int = PUBLISH_TIME, ttl: int = TTL_SECONDS,
                     instead: dict[str, DataFrame] | None = None) -> None:
    """Publish some products' lists of a run date again, from data that has been corrected since.

    The products go side by side, each with its own snapshot and publish.  The outcome
    is as if the faulty run had never touched them: keys that only it replaced get back
    what they had.  Fails if any of them fails; the others still take effect.
    """
    with ThreadPoolExecutor(max_workers=len(products)) as pool:
        jobs = [pool.submit(refresh_product, spark, tables_dir, folders, product, run_date, publish_time, ttl, instead)
                for product in products]
    for job in jobs:
        job.result()


def midnight(day: dt.date) -> int:
    """The first second of a day (UTC), in epoch seconds."""
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def backfill(spark: SparkSession, tables_dir: str, folders: WorkFolders, dumps: dict[dt.date, str],
             ttl: int = TTL_SECONDS, product: str | None = None, instead: dict[str, DataFrame] | None = None) -> None:
    """Catch up missed daily runs, oldest first, each from its own score dump.

    ``dumps`` maps run dates to Parquet paths.  A run publishes as of its date's
    midnight into what the run before left, so lists that only an earlier run
    touches keep that run's expiry.  Runs already published change nothing, unless
    their dump has been corrected since.
    """
    for run_date, path in sorted(dumps.items()):
        day = {**(instead or {}), "score_entries": spark.read.schema(SCHEMAS["score_entries"]).parquet(path)}
        if product:
            refresh_product(spark, tables_dir, folders, product, run_date, midnight(run_date), ttl, day)
        else:
            run_daily(spark, tables_dir, folders, run_date, midnight(run_date), ttl, instead=day)


# -- query functions ----------------------------------------------------------

def daily_refresh(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE,
                  publish_time: int = PUBLISH_TIME, ttl: int = TTL_SECONDS) -> DataFrame:
    """Live serving contents after the daily run (one row per key and member)."""
    folders = WorkFolders.fresh(spark, "daily-refresh")
    state = run_daily(spark, tables_dir, folders, run_date, publish_time, ttl)
    return S.live_view(state, publish_time)


def product_refresh(spark: SparkSession, tables_dir: str, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """One product's served lists after its job: snapshot written, lists published."""
    return refresh_product(spark, tables_dir, WorkFolders.fresh(spark, "product-refresh"), product)


def all_products_blend(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE,
                       k: int = B.DEFAULT_MAX_PER_SEED) -> DataFrame:
    """Every valid product's served lists, from the snapshots that the run wrote; rejected products are listed."""
    folders = WorkFolders.fresh(spark, "all-products")
    products = write_daily_snapshots(spark, tables_dir, folders, run_date)
    return served_from_pairs(N.read_snapshots(spark, folders.snapshots, products, run_date), k).select(*B.SERVED_COLUMNS)


def snapshot_write(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Every valid product's snapshot for ``run_date``, read back as one row
    per (product, seed) with the ordered list of (candidate, score)."""
    folders = WorkFolders.fresh(spark, "snapshot-write")
    products = write_daily_snapshots(spark, tables_dir, folders, run_date)
    return N.as_lists(N.read_snapshots(spark, folders.snapshots, products, run_date)).select(
        "product", "run_date", "seed_id", "key", "items")


def snapshot_read(spark: SparkSession, tables_dir: str, product: str = DEFAULT_PRODUCT,
                  run_date: dt.date = RUN_DATE) -> DataFrame:
    """One product's snapshot read back as ranked pairs (non-positive included)."""
    folders = WorkFolders.fresh(spark, "snapshot-read")
    write_daily_snapshots(spark, tables_dir, folders, run_date)
    pairs = N.read_snapshot(spark, folders.snapshots, product, run_date)
    # Lists are read whole, so a much-used seed's list may be too long for one task.
    return rank_in_group(pairs.select("product", "seed_id", "key", "candidate_id", "score"),
                         ["product", "seed_id"], B.list_order())


def publish_snapshot(spark: SparkSession, tables_dir: str, product: str = DEFAULT_PRODUCT,
                     run_date: dt.date = RUN_DATE, publish_time: int = PUBLISH_TIME,
                     ttl: int = TTL_SECONDS) -> DataFrame:
    """Publish one product's already written snapshot; return the live contents."""
    folders = WorkFolders.fresh(spark, "publish-snapshot")
    write_daily_snapshots(spark, tables_dir, folders, run_date)
    return publish_written_snapshot(spark, tables_dir, folders, product, run_date, publish_time, ttl)


def publish_written_snapshot(spark: SparkSession, tables_dir: str, folders: WorkFolders,
                             product: str, run_date: dt.date, publish_time: int = PUBLISH_TIME,
                             ttl: int = TTL_SECONDS) -> DataFrame:
    """Publish the snapshot of ``product`` and ``run_date`` found in ``folders``
    (failing if it does not exist) and return the live contents at the publish time."""
    N.read_snapshot(spark, folders.snapshots, product, run_date)
    table = publish_snapshots(spark, folders, [product], run_date, Tables(spark, tables_dir).serving_state, publish_time, ttl)
    return S.live_view(table.read(), publish_time)


def _blend_all(spark: SparkSession, tables_dir: str) -> tuple[Config, B.BlendInputs]:
    t = Tables(spark, tables_dir)
    cfg = Config.from_tables(t)
    return cfg, B.BlendInputs.build(cfg, t.catalog_lines, t.score_entries)


def serving_replace(spark: SparkSession, tables_dir: str, publish_time: int = PUBLISH_TIME,
                    ttl: int = TTL_SECONDS) -> DataFrame:
    """The merged serving table (all rows, expired ones included) after
    replacing every touched key, written as a new version and read back."""
    state = run_daily(spark, tables_dir, WorkFolders.fresh(spark, "serving-replace"), RUN_DATE, publish_time, ttl)
    return state.select("key", F.col("member").cast("string").alias("member"), "score", "expires_at")


def serving_live_view(spark: SparkSession, tables_dir: str, as_of: int = PUBLISH_TIME) -> DataFrame:
    """What the serving store returns at ``as_of``."""
    return S.live_view(Tables(spark, tables_dir).serving_state, as_of)


def publish_preview(spark: SparkSession, tables_dir: str, publish_time: int = PUBLISH_TIME) -> DataFrame:
    """Dry run: per touched key, members added, removed and kept by the publish."""
    _, inputs = _blend_all(spark, tables_dir)
    pairs = stored_pairs(inputs)
    touched = pairs.select("product", "seed_id", "key").distinct()
    new = served_from_pairs(pairs).select("key", F.col("candidate_id").alias("member"),
                                          F.lit(True).alias("in_new"))
    old = (S.live_view(Tables(spark, tables_dir).serving_state, publish_time)
           .join(touched.select("key"), "key", "left_semi")
           .select("key", "member", F.lit(True).alias("in_old")))
    both = new.join(old, ["key", "member"], "full_outer")
    counts = both.groupBy("key").agg(
        F.count_if(F.col("in_new") & F.col("in_old").isNull()).alias("added"),
        F.count_if(F.col("in_old") & F.col("in_new").isNull()).alias("removed"),
        F.count_if(F.col("in_old") & F.col("in_new")).alias("kept"),
        F.count_if(F.col("in_old")).alias("old_n"),
        F.count_if(F.col("in_new")).alias("new_n"))
    return (touched.join(counts, "key", "left")
            .select("product", "seed_id", "key",
                    F.when(F.coalesce("old_n", F.lit(0)) == 0, "new").otherwise("replace").alias("action"),
                    F.coalesce("added", F.lit(0)).alias("added"),
                    F.coalesce("removed", F.lit(0)).alias("removed"),
                    F.coalesce("kept", F.lit(0)).alias("kept"),
                    (F.coalesce("new_n", F.lit(0)) == 0).alias("emptied")))


def serving_inventory(spark: SparkSession, tables_dir: str, as_of: int = PUBLISH_TIME) -> DataFrame:
    """Per product prefix (null: no product): keys, members, live, expired and
    never-expiring keys, and the longest list."""
    t = Tables(spark, tables_dir)
    cfg = Config.from_tables(t)
    prefixes = [(p["product"], output_prefix_of(p["key_template"])) for p in cfg.products]
    per_key = (t.serving_state.groupBy("key")
               .agg(F.count(F.lit(1)).alias("members"), S.key_expiry().alias("expires_at")))
    per_key = S.with_product_of_key(per_key, prefixes)
    exp = F.col("expires_at")
    return per_key.groupBy("product").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("members").alias("members"),
        F.count_if(exp > F.lit(as_of)).alias("live_keys"),
        F.count_if(exp <= F.lit(as_of)).alias("expired_keys"),
        F.count_if(exp.isNull()).alias("no_expiry_keys"),
        F.max("members").cast("bigint").alias("max_members"))


def stale_serving_keys(spark: SparkSession, tables_dir: str, as_of: int = PUBLISH_TIME) -> DataFrame:
    """Live keys the next publish will not refresh, with the reason."""
    t = Tables(spark, tables_dir)
    cfg, inputs = _blend_all(spark, tables_dir)
    touched = blended_pairs(inputs).select("key").distinct()
    live = (t.serving_state.where(S.is_live(as_of)).groupBy("key")
            .agg(F.count(F.lit(1)).alias("members"), S.key_expiry().alias("expires_at")))
    stale = live.join(touched, "key", "left_anti")
    valid = [(p["product"], output_prefix_of(p["key_template"])) for p in cfg.valid_product_rows()]
    classes = cfg.spark.createDataFrame(
        [(p["product"], p["entity_class"]) for p in cfg.valid_product_rows()],
        "product string, entity_class string")
    tagged = S.with_product_of_key(stale, valid).join(F.broadcast(classes), "product", "left")
    in_catalog = inputs.catalog.select("entity_class", "seed_id", F.lit(True).alias("_in"))
    tagged = tagged.join(in_catalog, ["entity_class", "seed_id"], "left")
    reason = (F.when(F.col("product").isNull(), "unknown_prefix")
              .when(F.col("_in").isNull(), "seed_not_in_catalog")
              .otherwise("no_blended_pairs"))
    return tagged.select("key", reason.alias("reason"), "members", "expires_at")


def batch_lookup(spark: SparkSession, tables_dir: str, experiment: str = "similar_song",
                 prefix: str = "rs_simsong_", as_of: int = PUBLISH_TIME) -> DataFrame:
    """Many keys looked up at once: each key's live list, empty when missing."""
    t = Tables(spark, tables_dir)
    keys = (t.rec_requests.where(F.col("experiment") == experiment)
            .select(F.concat(F.lit(prefix), F.col("seed_id")).alias("key")).distinct())
    return S.lookup_lists(keys, t.serving_state, as_of)


# -- lists by store key -----------------------------------------------------

def store_keys(inputs: B.BlendInputs) -> DataFrame:
    """The store keys a blend needs: ``input_prefix + seed`` for every counting
    model and catalog seed of its products' classes, each model and seed once
    even when several products share the model.  Columns: key, model_id, seed_id.

    The catalog is joined to the (broadcast) counting terms on entity class.
    """
    terms = B.counting_terms(inputs).select("entity_class", "model_id", "input_prefix").distinct()
    return (inputs.catalog.join(F.broadcast(terms), "entity_class")
            .select(F.concat("input_prefix", "seed_id").alias("key"), "model_id", "seed_id")
            .distinct())


def model_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every list that a blend needs, looked up by its store key: model_id, seed_id, candidate_id, score.

    Null and NaN scores are passed through; the blend drops them.
    """
    _, inputs = _blend_all(spark, tables_dir)
    return (inputs.entries.join(store_keys(inputs), "key")
            .select("model_id", "seed_id", member_text(F.col("member")).alias("candidate_id"), "score").distinct())


def fetch_model_scores(inputs: B.BlendInputs, client_factory, batch_size: int = 500) -> DataFrame:
    """The same lists read from a live key-value store on the executors."""
    from blendwise.sources.store import fetch_lists
    fetched = fetch_lists(store_keys(inputs), client_factory, batch_size)
    return fetched.select("model_id", "seed_id", F.col("member").cast("string").alias("candidate_id"), "score")


def publish_lists(spark: SparkSession, tables_dir: str, publish_time: int = PUBLISH_TIME, ttl: int = TTL_SECONDS) -> DataFrame:
    """Blend and publish without snapshots; the live contents afterwards."""
    cfg, inputs = _blend_all(spark, tables_dir)
    table = ServingTable(spark, WorkFolders.fresh(spark, "publish-lists").serving, Tables(spark, tables_dir).serving_state)
    publish_lists_of(table, stored_pairs(inputs), [p["product"] for p in cfg.valid_product_rows()], RUN_DATE, publish_time, ttl)
    return S.live_view(table.read(), publish_time)


def publish_to_store(inputs: B.BlendInputs, client_factory, publish_time: int = PUBLISH_TIME,
                     ttl: int = TTL_SECONDS, k: int = B.DEFAULT_MAX_PER_SEED) -> None:
    """Publish every product's served lists into a live store: each touched
    key is replaced atomically by its served pairs with expiry ``T + ttl``."""
    from blendwise.sources.store import lists_to_publish, publish_lists
    pairs = blended_pairs(inputs)
    served = served_from_pairs(pairs, k)
    publish_lists(lists_to_publish(pairs.select("key"), served, publish_time + ttl), client_factory)


def resume_publish(table: ServingTable, pairs: DataFrame, products: list[str], run_date: dt.date = RUN_DATE,
                   publish_time: int = PUBLISH_TIME, ttl: int = TTL_SECONDS,
                   k: int | None = B.DEFAULT_MAX_PER_SEED) -> None:
    """Finish a publish of ``pairs`` that replaced only some keys of ``table``.

    Only keys whose rows differ from their target (members, scores or expiry) are
    replaced, so the result equals one uninterrupted publish.
    """
    new_rows = S.served_rows(served_from_pairs(pairs, k), publish_time, ttl)
    # Written once: the publish reads its pairs several times, and each would compare the whole table again.
    spark, path = pairs.sparkSession, fresh_dir(pairs.sparkSession, "keys-to-replace")
    S.keys_needing_replace(table.read(), pairs.select("key"), new_rows).write.parquet(path)
    need = spark.read.schema("key string").parquet(path)
    publish_lists_of(table, pairs.join(need, "key", "left_semi"), products, run_date, publish_time, ttl, k)
