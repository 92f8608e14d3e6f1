"""Jobs that score records with the saved forest (the ``forest_nodes`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.operators.forest import feature_importance
from vitalstream.operators.metrics import exact_auc
from vitalstream.operators.records import skip_invalid
from vitalstream.plans.common import FOREST, ID, forest_of, records, spec_of
from vitalstream.plans.oracle_parts import exact_auc_sql, scored_records
from vitalstream.session import work_dir
from vitalstream.sources.tables import read_table


def score_valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records with the saved forest's probability and class."""
    spec = spec_of(spark, tables_dir)
    valid = skip_invalid(records(spark, tables_dir), spec)
    return forest_of(spark, tables_dir).score(valid, spec.feature_names, "probability", "prediction")


def batch_score_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid record with the saved forest and write the scored table."""
    label = spec_of(spark, tables_dir).label.name
    out = score_valid_records(spark, tables_dir).select(ID, F.col(label).alias("label"), "prediction", "probability")
    path = f"{work_dir(spark, 'batch-score')}/scored"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BATCH_SCORE_RECORDS_SQL = scored_records() + """
SELECT record_id, label, CAST(probability > 0.5 AS INTEGER) AS prediction, probability FROM scored"""


def positive_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both class shares averaged over the trees, as plain double columns."""
    s = score_valid_records(spark, tables_dir)
    return s.select(ID, (F.lit(1.0) - F.col("probability")).alias("probability_0"),
                    F.col("probability").alias("probability_1"))


POSITIVE_PROBABILITY_SQL = scored_records() + """
SELECT record_id, 1.0 - probability AS probability_0, probability AS probability_1 FROM scored"""


def preview_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten valid records with the smallest record_id: label, class, probability.

    The ten ids are chosen before scoring (a top-10, not a sort), so only ten
    rows are scored."""
    spec = spec_of(spark, tables_dir)
    ten = skip_invalid(records(spark, tables_dir), spec).orderBy(ID).limit(10)
    scored = forest_of(spark, tables_dir).score(ten, spec.feature_names, "probability", "prediction")
    return scored.select(ID, F.col(spec.label.name).alias("label"), "prediction", "probability")


PREVIEW_PREDICTIONS_SQL = scored_records() + """
SELECT record_id, label, CAST(probability > 0.5 AS INTEGER) AS prediction, probability
FROM scored ORDER BY record_id LIMIT 10"""


def records_auc_saved_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the saved forest over all valid records."""
    label = spec_of(spark, tables_dir).label.name
    return exact_auc(score_valid_records(spark, tables_dir), "probability", label)


RECORDS_AUC_SAVED_FOREST_SQL = scored_records() + "," + exact_auc_sql("scored", "probability", "label")


def leaf_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid record and tree: the leaf reached and its class-1 share."""
    spec = spec_of(spark, tables_dir)
    forest = forest_of(spark, tables_dir)
    valid = skip_invalid(records(spark, tables_dir), spec)
    leaves = valid.select(ID, forest.leaves(*spec.feature_names).alias("leaves"))
    trees = F.array(*[F.lit(t) for t in forest.tree_ids()])
    exploded = leaves.select(ID, F.explode(F.arrays_zip(trees.alias("tree_id"), F.col("leaves").alias("leaf_id")))
                             .alias("z")).select(ID, F.col("z.tree_id").alias("tree_id"),
                                                 F.col("z.leaf_id").alias("leaf_id"))
    nodes = read_table(spark, tables_dir, FOREST).select(
        "tree_id", F.col("node_id").alias("leaf_id"),
        (F.col("impurity_stats")[1] / F.aggregate("impurity_stats", F.lit(0.0), lambda a, x: a + x))
        .alias("leaf_share")).dropDuplicates(["tree_id", "leaf_id"])
    # The node table is the bounded model already checked when the forest was loaded.
    return exploded.join(F.broadcast(nodes), ["tree_id", "leaf_id"]) \
        .select(ID, F.col("tree_id").cast("int"), F.col("leaf_id").cast("int"), "leaf_share")


LEAF_ASSIGNMENT_SQL = scored_records() + """
SELECT record_id, tree_id, node_id AS leaf_id, share AS leaf_share FROM leaves"""


def forest_structure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tree: nodes, leaves, depth, rows at the root and splits per feature.

    Counts are one aggregation over the node rows; depths come from the
    loaded forest, whose child links are walked level by level.
    """
    nodes = read_table(spark, tables_dir, FOREST).dropDuplicates(["tree_id", "node_id"])
    n_features = len(spec_of(spark, tables_dir).feature_names)
    counts = nodes.groupBy("tree_id").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum((F.col("left_child") == -1).cast("long")).alias("leaves"),
        F.max(F.when(F.col("node_id") == 0, F.col("raw_count"))).alias("root_rows"),
        *[F.sum(((F.col("left_child") != -1) & (F.col("split.feature_index") == i)).cast("long")).alias(f"f{i}")
          for i in range(n_features)])
    depths = spark.createDataFrame(forest_of(spark, tables_dir).tree_depths(), "tree_id int, depth int")
    # One row per tree of a bounded model.
    return counts.join(F.broadcast(depths), "tree_id", "left").select(
        F.col("tree_id").cast("int"), "nodes", "leaves", F.col("depth").cast("int"),
        F.col("root_rows").cast("long"), F.array(*[F.col(f"f{i}") for i in range(n_features)]).alias("split_features"))


FOREST_STRUCTURE_SUMMARY_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT * FROM forest_nodes),
d AS (SELECT tree_id, node_id, 0 AS depth FROM n WHERE node_id = 0
      UNION ALL
      SELECT c.tree_id, c.node_id, d.depth + 1 FROM d JOIN n p ON p.tree_id = d.tree_id AND p.node_id = d.node_id
      JOIN n c ON c.tree_id = p.tree_id AND (c.node_id = p.left_child OR c.node_id = p.right_child)),
depths AS (SELECT tree_id, max(depth) AS depth FROM d GROUP BY tree_id),
feat AS (SELECT t.tree_id, list(COALESCE(c.k, 0) ORDER BY t.i) AS split_features
         FROM (SELECT DISTINCT tree_id, i FROM n, range(11) r(i)) t
         LEFT JOIN (SELECT tree_id, split.feature_index AS i, count(*)::BIGINT AS k FROM n
                    WHERE left_child <> -1 GROUP BY ALL) c USING (tree_id, i)
         GROUP BY t.tree_id)
SELECT CAST(tree_id AS INTEGER) AS tree_id, count(*) AS nodes,
       CAST(sum(CASE WHEN left_child = -1 THEN 1 ELSE 0 END) AS BIGINT) AS leaves,
       CAST(any_value(depths.depth) AS INTEGER) AS depth,
       CAST(max(CASE WHEN node_id = 0 THEN raw_count END) AS BIGINT) AS root_rows,
       any_value(feat.split_features) AS split_features
FROM n JOIN depths USING (tree_id) JOIN feat USING (tree_id) GROUP BY tree_id"""


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the saved forest's impurity decrease owed to each feature.

    Per tree, each internal node adds gain x rows reaching it to its split
    feature; a tree's totals are scaled to sum to 1, summed over the trees and
    scaled again (the usual mean-decrease-in-impurity importance).  Features
    that never split get 0.
    """
    spec = spec_of(spark, tables_dir)
    imp = feature_importance(read_table(spark, tables_dir, FOREST))
    names = spark.createDataFrame([(f.feature_index, f.name) for f in spec.features],
                                  "feature_index int, feature string")
    return names.join(imp, "feature_index", "left").select(
        F.col("feature_index").cast("int"), "feature", F.coalesce("importance", F.lit(0.0)).alias("importance"))


FOREST_FEATURE_IMPORTANCE_SQL = """
WITH n AS (SELECT DISTINCT * FROM forest_nodes WHERE left_child >= 0),
per AS (SELECT tree_id, split.feature_index AS f, sum(gain * raw_count) AS g FROM n GROUP BY ALL),
scaled AS (SELECT f, CASE WHEN sum(g) OVER (PARTITION BY tree_id) > 0
                          THEN g / sum(g) OVER (PARTITION BY tree_id) ELSE 0 END AS g FROM per),
summed AS (SELECT f, sum(g) AS g FROM scaled GROUP BY f),
imp AS (SELECT f, CASE WHEN sum(g) OVER () > 0 THEN g / sum(g) OVER () ELSE 0 END AS importance FROM summed)
SELECT CAST(r.feature_index AS INTEGER) AS feature_index, r.name AS feature, COALESCE(imp.importance, 0.0) AS importance
FROM record_fields r LEFT JOIN imp ON imp.f = r.feature_index WHERE r.role = 'feature'"""
