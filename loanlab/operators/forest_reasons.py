"""What each feature adds to a forest's score of a row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlab.operators.forest_rules import saved_nodes


class TreeShares:
    """One tree as arrays over its nodes: their splits, children and share of positives."""

    def __init__(self, nodes: Sequence[Row]):
        splits = [node["split"] for node in nodes]
        values = [split["leftCategoriesOrThreshold"] for split in splits]
        self.share = np.array([node["impurityStats"][1] / sum(node["impurityStats"]) for node in nodes])
        self.children = np.array([(node["rightChild"], node["leftChild"]) for node in nodes])
        self.inner = self.children[:, 0] >= 0
        self.feature = np.array([split["featureIndex"] for split in splits])
        self.by_code = self.inner & np.array([split["numCategories"] >= 0 for split in splits])
        self.threshold = np.array([v[0] if inner and not coded else 0.0
                                   for v, inner, coded in zip(values, self.inner, self.by_code, strict=True)])
        self.left_codes = np.zeros((len(nodes), max(1, *(split["numCategories"] for split in splits))), bool)
        for at in np.flatnonzero(self.by_code):
            self.left_codes[at, np.array(values[at], int)] = True

    def add_changes(self, rows: np.ndarray, changes: np.ndarray) -> None:
        """Follow all ``rows`` to their leaves; add each step's change of the share to the feature split on."""
        moving, node = np.arange(len(rows)), np.zeros(len(rows), int)
        while len(moving := moving[self.inner[node]]):
            node = node[self.inner[node]]
            feature = self.feature[node]
            value, by_code = rows[moving, feature], self.by_code[node]
            left = np.where(by_code, self.left_codes[node, np.where(by_code, value, 0).astype(int)], value <= self.threshold[node])
            child = self.children[node, left.astype(int)]
            changes[moving, feature] += self.share[child] - self.share[node]
            node = child


def with_reasons(scored: DataFrame, model: RandomForestClassificationModel, model_dir: str, names: Sequence[str],
                 features: str = "features") -> DataFrame:
    """Replace the array ``features`` by what its values did to the score of ``model``.

    On the way from a tree's root to a leaf, each step changes the share of positives among the tree's training
    rows; the change belongs to the feature split on. ``contributions`` has one value per feature, its changes
    averaged over the trees. ``base`` is the mean share at the roots, so that base and contributions add up to
    the score. ``reasons`` gives the ``names`` of the features that raised it, the strongest first, ties in feature order.

    The model is saved to the new folder ``model_dir`` and read from there. Tasks get its nodes, whose number is
    bounded by the trees' depth.
    """
    by_tree: dict[int, list[Row]] = {}
    for node in saved_nodes(scored.sparkSession, model, model_dir):
        by_tree.setdefault(node["treeID"], []).append(node)
    trees = [TreeShares(nodes) for nodes in by_tree.values()]
    others = [c for c in scored.columns if c != features]
    schema = T.StructType([*scored.select(*others).schema, T.StructField("contributions", T.ArrayType(T.DoubleType()))])

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch[features].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(names))
            changes = np.zeros(rows.shape)
            for tree in trees:
                tree.add_changes(rows, changes)
            means = pa.array(list(changes / len(trees)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), means], names=schema.names)

    explained = scored.mapInArrow(explain, schema)
    labels = F.array(*map(F.lit, names))
    raised = F.filter(F.transform("contributions", lambda x, i: F.struct((-x).alias("fall"), i.alias("at"))), lambda x: x.fall < 0)
    return explained.select(*others, F.lit(float(np.mean([tree.share[0] for tree in trees]))).alias("base"), "contributions",
                            F.transform(F.array_sort(raised), lambda x: F.get(labels, x["at"])).alias("reasons"))
