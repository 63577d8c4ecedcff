"""Export a Spark ML random forest to NumPy arrays so that tasks can score candidates as they generate them."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from punctuality.workspace import new_scratch_path


@dataclass(frozen=True)
class Forest:
    """Flattened nodes of all trees. A split goes ``left`` if feature value <= threshold; leaves have feature -1."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each feature row, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        while (is_internal := self.feature[nodes] >= 0).any():
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(
                is_internal,
                np.where(goes_left, self.left[nodes], self.right[nodes]),
                nodes,
            )
        return self.positive_share[nodes].mean(axis=1)


def export_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Convert a binary classifier with continuous features to a ``Forest`` by saving it and reading its node table."""
    model_path = new_scratch_path(spark, "forest")
    model.save(model_path)
    class_counts = F.col("nodeData.impurityStats")
    nodes_df = spark.read.parquet(f"{model_path}/data").select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("node"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.coalesce(
            F.get("nodeData.split.leftCategoriesOrThreshold", 0), F.lit(0.0)
        ).alias("threshold"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        (class_counts[1] / (class_counts[0] + class_counts[1])).alias("positive_share"),
    )
    table = nodes_df.toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
    tree, node, feature, threshold, left, right, positive_share = (
        column.to_numpy() for column in table.columns
    )
    roots = np.flatnonzero(node == 0)
    return Forest(
        roots,
        feature,
        threshold,
        left + roots[tree],
        right + roots[tree],
        positive_share,
    )
