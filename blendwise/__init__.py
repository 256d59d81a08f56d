"""blendwise: offline blending of recommendation models' similar-item lists on Spark.

Several upstream models each publish, per seed item, a scored list of similar
candidates.  A *product* mixes some of those models with configured weights.
This package computes every product's blended, ranked and capped lists as one
DataFrame plan, writes dated snapshots, publishes them to a serving table or a
key-value store with whole-list replacement and expiry, and runs the experiment
side around it: traffic splitting, per-user reranking and feedback read-outs.

Every public function takes and returns DataFrames (or paths), so the whole job
runs on the executors; only small configuration tables are ever inspected on
the driver, and always behind a size check.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
