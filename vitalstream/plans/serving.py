"""Jobs that train a forest, put it into service and decide which one stays there.

A forest in service lives in a model folder (``vitalstream.operators.models``).
The scoring stream reads it from there, so a forest saved by another job takes
over at the next micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstream.operators import training as TR
from vitalstream.operators.forest import NodeForest
from vitalstream.operators.messages import scorable_inputs
from vitalstream.operators.metrics import exact_auc
from vitalstream.operators.models import ModelFolder
from vitalstream.operators.records import skip_invalid
from vitalstream.plans.common import FOREST, forest_of, inputs, spec_of
from vitalstream.plans.model import fitted_model
from vitalstream.session import spread, work_dir
from vitalstream.sources.csv import read_csv, schema_report
from vitalstream.sources.tables import read_table
from vitalstream.spec import RecordSpec

SAVED, NEW = "saved", "new"


def fit_and_serve(records: DataFrame, spec: RecordSpec, models: ModelFolder, name: str = NEW, num_trees: int = TR.NUM_TREES,
                  max_depth: int = TR.MAX_DEPTH, seed: int = TR.SEED) -> NodeForest:
    """Fit a forest to the valid records and put it into service.

    No id is needed: rows are laid out by a hash of their fields, so the same
    records give the same forest.
    """
    spark = records.sparkSession
    fields = [f.name for f in spec.ordered]
    rows = skip_invalid(records, spec).select(*fields, F.xxhash64(*fields).alias("row"))
    model = TR.fit_forest(TR.prepare_training_rows(rows, spec, id_col="row"), spec, num_trees=num_trees, max_depth=max_depth, seed=seed)
    path = f"{work_dir(spark, 'fitted')}/forest"
    TR.save_model(model, path)
    models.save(TR.forest_nodes_of(spark, path), name)
    return models.forest()[1]


def train_from_csv(spark: SparkSession, csv_path: str, model_path: str, spec: RecordSpec, num_trees: int = TR.NUM_TREES,
                   max_depth: int = TR.MAX_DEPTH, seed: int = TR.SEED) -> DataFrame:
    """Fit a forest to a CSV file with header and save it to ``model_path``, in place of an earlier one.

    Reports ``rows``, ``columns`` (name and inferred type of each) and ``training_auc``.
    A scorer in another job serves it with ``ModelFolder(spark, model_path)``.
    """
    found = read_csv(spark, csv_path)
    missing = [f.name for f in spec.ordered if f.name not in found.columns]
    if missing:
        raise ValueError(f"{csv_path} lacks the columns {missing}")
    records = spread(found).select(*[F.col(f.name).cast(f.spark_type).alias(f.name) for f in spec.ordered]).persist()
    forest = fit_and_serve(records, spec, ModelFolder(spark, model_path), num_trees=num_trees, max_depth=max_depth, seed=seed)
    auc = exact_auc(forest.score(skip_invalid(records, spec), spec.feature_names), "probability", spec.label.name).first()["auc"]
    row = (records.count(), ", ".join(f"{name} {kind}" for _, name, kind in schema_report(found)), auc)
    records.unpersist()
    return spark.createDataFrame([row], "rows long, columns string, training_auc double")


def compare_forests(labelled: DataFrame, features: list[str], label: str, saved: NodeForest, new: NodeForest) -> DataFrame:
    """Exact AUC of two forests over the same rows: ``model, messages, deaths, auc, chosen``.

    The new forest is chosen if its AUC is higher; the saved one stays on a
    tie, and where the rows lack one of the classes.
    """
    spark = labelled.sparkSession
    scored = new.score(saved.score(labelled.where(F.col(label).isin(0, 1)), features, SAVED, None), features, NEW, None)
    path = f"{work_dir(spark, 'compared')}/scores"
    scored.select(SAVED, NEW, label).write.parquet(path)
    results = {name: exact_auc(spark.read.parquet(path), name, label).first() for name in (SAVED, NEW)}
    better = results[NEW].auc is not None and results[NEW].auc > results[SAVED].auc
    rows = [(name, r.rows, r.positives, r.auc, better == (name == NEW)) for name, r in results.items()]
    return spark.createDataFrame(rows, "model string, messages long, deaths long, auc double, chosen boolean")


def compare_saved_and_new_forest(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Test a newly trained forest against the saved one on all labelled input
    messages, and put the better one into service in ``model_path``."""
    spec = spec_of(spark, tables_dir)
    nodes = {SAVED: read_table(spark, tables_dir, FOREST), NEW: TR.forest_nodes_of(spark, fitted_model(spark, tables_dir).path)}
    messages = scorable_inputs(inputs(spark, tables_dir), spec)
    result = compare_forests(messages, spec.feature_names, spec.label.output_field, forest_of(spark, tables_dir), NodeForest(spark, nodes[NEW]))
    chosen = result.where("chosen").first()["model"]
    ModelFolder(spark, model_path or f"{work_dir(spark, 'in-service')}/models").save(nodes[chosen], chosen)
    return result
