"""Trees that were grown in shared passes, as Spark ML models.

Spark ML takes finished trees only from storage, so they are written as its tables of trees and
nodes and then loaded. The result is saved and scores like any other model, on streams too. Its
nodes carry no row counts or gains, and so it has no feature importances.
"""

import json
import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tabvote.models.binning import Binning
from tabvote.models.growth import Level, select_trees
from tabvote.session import new_work_dir
from tabvote.sources.tables import report_table

# By impurity: the class of a single tree, and a node's prediction and statistics given its mean.
_TREE_KINDS = {
    "gini": (
        "classification.DecisionTreeClassificationModel",
        "mean > 0.5",
        "1 - mean, mean",
    ),
    "variance": (
        "regression.DecisionTreeRegressionModel",
        "mean",
        "1D, mean, mean * mean",
    ),
}


def build_forest_model(
    spark: SparkSession, binning: Binning, levels: Sequence[Level], settings: Mapping
) -> RandomForestClassificationModel:
    """The forest whose leaves hold the share of class 1. ``settings`` are Spark ML parameters."""
    trees = [
        select_trees(levels, root) for root in np.arange(len(levels[0].splits))[:, None]
    ]
    settings = {**settings, "impurity": "gini", "numTrees": len(trees)}
    weighted = [(1.0, tree) for tree in trees]
    return _load_as_spark_model(
        RandomForestClassificationModel, spark, binning, weighted, settings
    )


def build_boosted_model(
    spark: SparkSession, binning: Binning, trees: Sequence[tuple], settings: Mapping
) -> GBTClassificationModel:
    """The sum of trees that each come with their step. ``settings`` are Spark ML parameters."""
    settings = {**settings, "impurity": "variance", "maxIter": len(trees)}
    weighted = [(step.item(), levels) for step, levels in trees]
    return _load_as_spark_model(
        GBTClassificationModel, spark, binning, weighted, settings
    )


def _load_as_spark_model[Model](
    kind: type[Model],
    spark: SparkSession,
    binning: Binning,
    trees: Sequence[tuple[float, Sequence[Level]]],
    settings: Mapping,
) -> Model:
    tree_class, prediction, statistics = _TREE_KINDS[settings["impurity"]]
    path = new_work_dir(spark, "trees")

    def metadata(class_name: str, parameters: Mapping) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": f"{class_name.partition('.')[2]}_{uuid.uuid4().hex[:12]}",
                "paramMap": parameters,
                "defaultParamMap": {},
                "numFeatures": binning.bins.n_features,
                "numClasses": 2,
                "numTrees": len(trees),
            }
        )

    whole = metadata(f"classification.{kind.__name__}", settings)
    report_table(spark, [(whole,)], "value string").write.text(f"{path}/metadata")
    listed = (
        (number, metadata(tree_class, {"impurity": settings["impurity"]}), weight)
        for number, (weight, _) in enumerate(trees)
    )
    listing = report_table(spark, listed, "treeID int, metadata string, weights double")
    listing.write.parquet(f"{path}/treesMetadata")
    nodes = pa.concat_tables(
        _build_node_table(binning, at, levels) for at, (_, levels) in enumerate(trees)
    )
    spark.createDataFrame(nodes.combine_chunks()).selectExpr(
        "int(tree) AS treeID",
        f"""struct(
            int(id) AS id, double({prediction}) AS prediction, 0D AS impurity,
            array({statistics}) AS impurityStats, 0L AS rawCount, 0D AS gain,
            int(low) AS leftChild, int(high) AS rightChild,
            struct(
                int(feature) AS featureIndex, array(threshold) AS leftCategoriesOrThreshold,
                -1 AS numCategories
            ) AS split
        ) AS nodeData""",
    ).write.parquet(f"{path}/data")
    return kind.load(path)


def _build_node_table(
    binning: Binning, number: int, levels: Sequence[Level]
) -> pa.Table:
    """One tree's root and branches, level by level. Split n leads to the nodes 2n+1 and 2n+2."""
    splits, means, children = map(np.concatenate, zip(*levels, strict=True))
    is_inner = np.append(True, children >= 0)
    split_no = np.cumsum(is_inner) - 1
    split = splits[split_no]
    # A category's rows take the first branch, and their indicator lies above the threshold.
    is_category = np.isnan(binning.thresholds[split])
    return pa.table(
        {
            "tree": np.full(len(split), number),
            "id": np.arange(len(split)),
            "mean": np.append(0.0, means),
            "low": np.where(is_inner, 2 * split_no + 1 + is_category, -1),
            "high": np.where(is_inner, 2 * split_no + 2 - is_category, -1),
            # A bin without a slot stands only above two equal leaves, where any feature will do.
            "feature": binning.bins.feature[split] % binning.bins.n_features,
            "threshold": np.where(is_category, 0.5, binning.thresholds[split]),
        }
    )
