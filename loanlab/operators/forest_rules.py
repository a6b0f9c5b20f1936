"""A fitted forest as a table of readable split rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession

RULES_SCHEMA = ("tree int, node int, depth int, feature string, threshold double, left_labels array<string>, "
                "left_node int, right_node int, p_default double")


def saved_nodes(spark: SparkSession, model: RandomForestClassificationModel, model_dir: str) -> list[Row]:
    """The nodes of ``model`` by tree and number, parents first, as saved to the new folder ``model_dir``.

    They are as many as the model has, which the driver holds anyway.
    """
    model.save(model_dir)
    return spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()


def forest_rules(spark: SparkSession, model: RandomForestClassificationModel, model_dir: str, features: Sequence[str],
                 labels: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per node of ``model``, which is saved to the new folder ``model_dir`` and read from there.

    ``features`` names the model's inputs in order; ``labels`` gives the labels of those that are category
    codes, in the order of their codes. Values up to ``threshold``, or labels in ``left_labels``, go to
    ``left_node``, all others to ``right_node``. Trees count from 1, nodes from 0, the root. The table is as
    large as the model, which the driver holds anyway.
    """
    depths: dict[tuple[int, int], int] = {}
    rows = []
    for node in saved_nodes(spark, model, model_dir):
        tree, own = node["treeID"], node["id"]
        depth = depths.pop((tree, own), 0)
        stats = node["impurityStats"]
        feature, threshold, left_labels, left, right = None, None, None, None, None
        if node["leftChild"] >= 0:
            left, right, split = node["leftChild"], node["rightChild"], node["split"]
            depths[tree, left] = depths[tree, right] = depth + 1
            feature, values = features[split["featureIndex"]], split["leftCategoriesOrThreshold"]
            if split["numCategories"] < 0:
                threshold = values[0]
            else:
                left_labels = sorted(labels[feature][int(code)] for code in values)
        rows.append((tree + 1, own, depth, feature, threshold, left_labels, left, right, stats[1] / sum(stats)))
    return spark.createDataFrame(rows, RULES_SCHEMA)
