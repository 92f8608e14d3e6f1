"""Jobs over the prediction topic: quality of the streamed scores and recent history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.operators import metrics as M
from vitalstream.operators import recent as RC
from vitalstream.operators.messages import RECORD_ID, prediction_features
from vitalstream.operators.offsets import inside, intervals_of, merged
from vitalstream.plans.common import decoded_predictions, forest_of, predictions, spec_of
from vitalstream.plans.oracle_parts import (
    FEATURE_FIELDS, PREDICTION_DOCS, all_features_valid, decoded_predictions_cte, exact_auc_sql, forest_walk, kind,
    number,
)
from vitalstream.session import work_dir
from vitalstream.sources import fs

RECENT_N = 50
QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def decode_prediction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction messages with the monitor's defaults; malformed ones skipped."""
    return decoded_predictions(spark, tables_dir).select(
        "partition", "offset", "timestamp", "id", "predicted_death_event", "death_probability",
        "actual_death_event", "has_probability")


DECODE_PREDICTION_MESSAGES_SQL = "WITH " + decoded_predictions_cte() + """
SELECT "partition", "offset", "timestamp", id, predicted_death_event, death_probability, actual_death_event,
       has_probability FROM dec"""


def _labelled_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages that held both a probability and an actual outcome."""
    return decoded_predictions(spark, tables_dir).where(
        F.col("has_probability") & F.col("actual_death_event").isNotNull())


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against actual outcome counts over labelled decoded messages."""
    return M.confusion(decoded_predictions(spark, tables_dir), "predicted_death_event", "actual_death_event")


CONFUSION_COUNTS_SQL = "WITH " + decoded_predictions_cte() + """
SELECT predicted_death_event, actual_death_event, count(*) AS messages FROM dec
WHERE actual_death_event IS NOT NULL GROUP BY ALL"""


def roc_auc_of_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the streamed probabilities against the actual outcomes."""
    return M.exact_auc(_labelled_scores(spark, tables_dir), "death_probability", "actual_death_event")


_LABELLED = """,
lab AS (SELECT * FROM dec WHERE has_probability AND actual_death_event IS NOT NULL),"""

ROC_AUC_OF_PREDICTIONS_SQL = "WITH " + decoded_predictions_cte() + _LABELLED + exact_auc_sql(
    "lab", "death_probability", "actual_death_event")


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false positive counts and rates at every distinct probability."""
    return M.roc_points(_labelled_scores(spark, tables_dir), "death_probability", "actual_death_event")


ROC_CURVE_POINTS_SQL = "WITH " + decoded_predictions_cte() + _LABELLED + """
per AS (SELECT death_probability AS t, sum(CASE WHEN actual_death_event = 1 THEN 1 ELSE 0 END) AS pos,
               sum(CASE WHEN actual_death_event = 0 THEN 1 ELSE 0 END) AS neg FROM lab GROUP BY 1),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM per),
cum AS (SELECT t, sum(pos) OVER (ORDER BY t DESC) AS tp, sum(neg) OVER (ORDER BY t DESC) AS fp FROM per)
SELECT t AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr
FROM cum, tot"""


def binned_auc_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass AUC estimate from a 65,536-bin histogram per class; its error
    is at most the share of (positive, negative) pairs that share a bin with
    different scores, halved."""
    return M.binned_auc(_labelled_scores(spark, tables_dir), "death_probability", "actual_death_event")


def probability_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the streamed probability (rank error 1/10,000)."""
    held = decoded_predictions(spark, tables_dir).where("has_probability")
    return M.quantiles(held, "death_probability", QUANTILES)


def daily_prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: messages, predicted ones, mean probability, labelled, actual ones."""
    return RC.daily_predictions(decoded_predictions(spark, tables_dir))


DAILY_PREDICTION_SUMMARY_SQL = "WITH " + decoded_predictions_cte() + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS messages,
       CAST(sum(CASE WHEN predicted_death_event = 1 THEN 1 ELSE 0 END) AS BIGINT) AS predicted_ones,
       avg(CASE WHEN has_probability THEN death_probability END) AS mean_probability,
       CAST(count(actual_death_event) AS BIGINT) AS labelled,
       CAST(sum(CASE WHEN actual_death_event = 1 THEN 1 ELSE 0 END) AS BIGINT) AS actual_ones
FROM dec GROUP BY 1"""


def prediction_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages whose class disagrees with probability > 0.5, defaults included."""
    d = decoded_predictions(spark, tables_dir)
    implied = (F.col("death_probability") > 0.5).cast("int")
    return d.where(F.col("predicted_death_event") != implied).select(
        "partition", "offset", "id", "predicted_death_event", "death_probability", "has_prediction",
        "has_probability")


PREDICTION_CONSISTENCY_CHECK_SQL = "WITH " + decoded_predictions_cte() + """
SELECT "partition", "offset", id, predicted_death_event, death_probability, has_prediction, has_probability
FROM dec WHERE predicted_death_event <> CAST(death_probability > 0.5 AS INTEGER)"""


def recent_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 50 decoded messages numbered by arrival, with both chart series."""
    recent = RC.chart_series(RC.last_n(decoded_predictions(spark, tables_dir), RECENT_N))
    return recent.select("position", "id", "predicted_death_event", "actual_death_event", "actual_filled",
                         "death_probability", "above_threshold")


_RECENT = """,
ranked AS (SELECT *, row_number() OVER (ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS back,
                  count(*) OVER () AS total FROM dec),
recent AS (SELECT *, CAST(row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS INTEGER) AS position
           FROM ranked WHERE back <= 50)"""

RECENT_SERIES_SQL = "WITH " + decoded_predictions_cte() + _RECENT + """
SELECT position, id, predicted_death_event, actual_death_event,
       CAST(COALESCE(actual_death_event, 0) AS INTEGER) AS actual_filled, death_probability,
       death_probability > 0.5 AS above_threshold
FROM recent"""


def recent_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, first and last arrival positions and any actual outcome over the last 50."""
    return RC.recent_summary(decoded_predictions(spark, tables_dir), RECENT_N)


RECENT_SUMMARY_SQL = "WITH " + decoded_predictions_cte() + _RECENT + """
SELECT count(*) AS rows, CAST(min(total - back + 1) AS BIGINT) AS first_position,
       CAST(max(total - back + 1) AS BIGINT) AS last_position,
       COALESCE(bool_or(actual_death_event IS NOT NULL), false) AS any_actual
FROM recent"""


def recent_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the last 50 predictions matched the actual outcome, among labelled ones."""
    return RC.recent_accuracy(decoded_predictions(spark, tables_dir), RECENT_N)


RECENT_ACCURACY_SQL = "WITH " + decoded_predictions_cte() + _RECENT + """
SELECT count(*) AS rows, CAST(count(actual_death_event) AS BIGINT) AS labelled,
       CAST(COALESCE(sum(CASE WHEN actual_death_event = predicted_death_event THEN 1 ELSE 0 END), 0) AS BIGINT)
           AS correct,
       CASE WHEN count(actual_death_event) > 0
            THEN sum(CASE WHEN actual_death_event = predicted_death_event THEN 1 ELSE 0 END)
                 / count(actual_death_event) END AS accuracy
FROM recent"""


def rescore_prediction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescore the features carried in prediction messages with the saved forest
    and flag messages whose class changes."""
    spec = spec_of(spark, tables_dir)
    rows = prediction_features(predictions(spark, tables_dir), spec)
    feats = [f.output_field for f in spec.features]
    scored = forest_of(spark, tables_dir).score(rows, feats, "current_probability", None)
    return scored.select(
        "partition", "offset", F.col("death_probability").alias("earlier_probability"), "current_probability",
        ((F.col("death_probability") > 0.5) != (F.col("current_probability") > 0.5)).alias("changed"))


def _rescore_sql() -> str:
    feats = ", ".join(number(n) for n, _, _ in FEATURE_FIELDS)
    held = f"{kind('death_probability', False)} IN ('valid', 'nan')"
    return f"""WITH RECURSIVE {PREDICTION_DOCS},
src AS (SELECT "partition", "offset", {number('death_probability')} AS earlier, [{feats}]::DOUBLE[] AS x
        FROM docs WHERE doc IS NOT NULL AND {all_features_valid()} AND {held}),
{forest_walk('src', '"partition", "offset"')},
p AS (SELECT "partition", "offset", sum(share ORDER BY tree_id) / count(*) AS current_probability
      FROM leaves GROUP BY ALL)
SELECT "partition", "offset", earlier AS earlier_probability, current_probability,
       (earlier > 0.5) <> (current_probability > 0.5) AS changed
FROM src JOIN p USING ("partition", "offset")"""


RESCORE_PREDICTION_MESSAGES_SQL = _rescore_sql()


def precision_recall_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the streamed predictions at every whole-percent
    threshold, to choose where a predicted death is flagged."""
    return M.threshold_metrics(_labelled_scores(spark, tables_dir), "death_probability", "actual_death_event", [i / 100 for i in range(101)])


def calibration_by_probability_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted death probability against the share of actual deaths in ten
    bands, to see whether a stated risk can be taken at its word."""
    scores = _labelled_scores(spark, tables_dir)
    bounds = F.array(*[F.lit(i / 10) for i in range(1, 10)])
    band = F.size(F.filter(bounds, lambda b: b <= F.col("death_probability"))).alias("band")
    return scores.where(F.col("death_probability").between(0, 1) & F.col("actual_death_event").isin(0, 1)).groupBy(band).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("actual_death_event").cast("long")).alias("deaths"),
        F.avg("death_probability").alias("mean_probability"), F.avg("actual_death_event").alias("death_rate"))


# ---------------------------------------------------------------- keyed latest state, merged by day

def upsert_days(spark: SparkSession, table_path: str, decoded: DataFrame) -> str:
    """Upsert decoded messages into the keyed table, one version per call.

    The table holds per key the message count and the last message in arrival
    order (``rows/``), and the offsets merged so far as intervals (``merged/``).
    Messages merged before are left out, so merging a day twice changes nothing
    and messages that arrive late for a day are added.  The merge does not
    depend on order: one call with several days gives the same table as one
    call per day, so a daily job passes one day and a backfill many.

    Each call writes a new version folder and returns its path.  A version
    counts once it is marked ``done``; what a stopped call left is written over.
    """
    versions = [d for d in fs.list_dirs(spark, table_path) if d.startswith("v=") and fs.exists(spark, f"{table_path}/{d}/done")]
    target = f"{table_path}/v={int(versions[-1].removeprefix('v=')) + 1 if versions else 0:06d}"
    if "topic" not in decoded.columns:  # all of one topic
        decoded = decoded.withColumn("topic", F.lit(""))
    positions = intervals_of(decoded)
    if versions:
        last = f"{table_path}/{versions[-1]}"
        before = spark.read.parquet(f"{last}/merged")
        positions = merged(positions.unionByName(before))
        decoded = decoded.join(inside(decoded, before), RECORD_ID, "left_anti")
    rows = RC.latest_per_key(decoded)
    if versions:
        rows = RC.merge_latest(rows.unionByName(spark.read.parquet(f"{last}/rows")))
    rows.write.mode("overwrite").parquet(f"{target}/rows")
    positions.write.mode("overwrite").parquet(f"{target}/merged")
    fs.make_dir(spark, f"{target}/done")
    return target


def latest_prediction_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the prediction messages into a keyed table by UTC day, keeping per
    key its message count and latest prediction and outcome (a backfill of
    every day in one upsert)."""
    decoded = decoded_predictions(spark, tables_dir)
    table = f"{work_dir(spark, 'latest-by-key')}/table"
    path = upsert_days(spark, table, decoded)
    return spark.read.parquet(f"{path}/rows").drop("last_timestamp")


LATEST_PREDICTION_BY_KEY_SQL = "WITH " + decoded_predictions_cte() + """,
k AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC)
                AS back, count(*) OVER (PARTITION BY key) AS messages FROM dec WHERE key IS NOT NULL)
SELECT key, messages, "partition", "offset", predicted_death_event, death_probability, actual_death_event
FROM k WHERE back = 1"""
