"""Deployed model tables: the registry, logistic scorecard terms and boosted-tree nodes.

These tables are small and do not grow with the data (a few rows per model), so a
model's terms or trees are collected once on the driver and compiled into column
expressions; only the applicant rows stay distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.sources.tables import read_table


@dataclass(frozen=True)
class RegisteredModel:
    model_id: str
    model_name: str
    kind: str
    run_id: str
    stage: str
    threshold: float
    base_margin: float | None


@dataclass(frozen=True)
class Term:
    term_no: int
    feature: str
    source_column: str | None
    level: str | None
    center: float | None
    scale: float | None
    coefficient: float


@dataclass(frozen=True)
class TreeNode:
    tree_id: int
    node_id: int
    feature: str | None
    threshold: float | None
    left_child: int
    right_child: int
    default_left: bool
    leaf_value: float | None
    cover: float
    gain: float | None


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")


def resolve_model(spark: SparkSession, data_dir: str, kind: str,
                  model_id: str | None = None, stage: str = "Production") -> RegisteredModel:
    """The registry entry for ``model_id``, or the newest model of ``kind`` in ``stage``."""
    reg = registry(spark, data_dir)
    if model_id is not None:
        rows = reg.where(F.col("model_id") == model_id).collect()
    else:
        rows = (reg.where((F.col("kind") == kind) & (F.col("stage") == stage))
                .orderBy(F.col("registered_at").desc(), F.col("version").desc()).limit(1).collect())
    if not rows:
        raise ValueError(f"no registered {kind} model ({model_id or stage})")
    r = rows[0]
    return RegisteredModel(r.model_id, r.model_name, r.kind, r.run_id, r.stage,
                           float(r.threshold), None if r.base_margin is None else float(r.base_margin))


def load_terms(spark: SparkSession, data_dir: str, model_id: str) -> list[Term]:
    """The scorecard's terms in term_no order (copies of a term collapse to one)."""
    rows = (read_table(spark, data_dir, "model_terms").where(F.col("model_id") == model_id)
            .dropDuplicates(["term_no"]).orderBy("term_no").collect())
    if not rows:
        raise ValueError(f"model {model_id} has no terms")
    return [Term(int(r.term_no), r.feature, r.source_column, r.level,
                 None if r.center is None else float(r.center),
                 None if r.scale is None else float(r.scale), float(r.coefficient)) for r in rows]


def load_trees(spark: SparkSession, data_dir: str, model_id: str) -> dict[int, dict[int, TreeNode]]:
    """The ensemble's nodes grouped by tree (copies of a node collapse to one)."""
    rows = (read_table(spark, data_dir, "tree_nodes").where(F.col("model_id") == model_id)
            .dropDuplicates(["tree_id", "node_id"]).collect())
    if not rows:
        raise ValueError(f"model {model_id} has no tree nodes")
    trees: dict[int, dict[int, TreeNode]] = {}
    for r in rows:
        trees.setdefault(int(r.tree_id), {})[int(r.node_id)] = TreeNode(
            int(r.tree_id), int(r.node_id), r.feature,
            None if r.threshold is None else float(r.threshold),
            int(r.left_child), int(r.right_child), bool(r.default_left),
            None if r.leaf_value is None else float(r.leaf_value),
            float(r.cover), None if r.gain is None else float(r.gain))
    return dict(sorted(trees.items()))
