"""Operators on labelled record tables: projection, validity, keys and profile."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstream.operators.ranking import dense_positions
from vitalstream.spec import RecordSpec


def _bad(c: str, dtype: str) -> Column:
    """True when a feature value is null, or NaN for a double."""
    col = F.col(c)
    return col.isNull() | F.isnan(col) if dtype == "double" else col.isNull()


def training_projection(df: DataFrame, spec: RecordSpec, id_col: str = "record_id") -> DataFrame:
    """The id, the features in feature order and the label renamed to ``label``.

    No row is filtered and the pass-through fields (follow-up time) are left out.
    """
    return df.select(F.col(id_col), *[F.col(f) for f in spec.feature_names],
                     F.col(spec.label.name).alias("label"))


def valid_condition(spec: RecordSpec) -> Column:
    """True when every feature is present and not NaN."""
    bad = F.lit(False)
    for f in spec.features:
        bad = bad | _bad(f.name, f.data_type)
    return ~bad


def skip_invalid(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """Rows whose features are all present and not NaN; other columns may be null.

    This is the only row filter before training and scoring.  It is a plain
    predicate, so it is pushed into the Parquet scan where possible.
    """
    return df.where(valid_condition(spec))


def rejected(df: DataFrame, spec: RecordSpec, id_col: str = "record_id") -> DataFrame:
    """The rows ``skip_invalid`` drops: id, first bad feature, its kind
    ('null' or 'nan') and how many features are bad."""
    first_field, first_kind = None, None
    for f in reversed(spec.features):
        c = F.col(f.name)
        kind = F.when(c.isNull(), F.lit("null"))
        if f.data_type == "double":
            kind = kind.when(F.isnan(c), F.lit("nan"))
        is_bad = _bad(f.name, f.data_type)
        first_field = F.when(is_bad, F.lit(f.name)).otherwise(first_field if first_field is not None else F.lit(None))
        first_kind = F.when(is_bad, kind).otherwise(first_kind if first_kind is not None else F.lit(None))
    n_bad = sum((_bad(f.name, f.data_type).cast("int") for f in spec.features), F.lit(0))
    return df.where(~valid_condition(spec)).select(
        F.col(id_col), first_field.cast("string").alias("first_bad_field"),
        first_kind.cast("string").alias("kind"), n_bad.cast("int").alias("bad_fields"))


def assemble(df: DataFrame, spec: RecordSpec, out_col: str = "features") -> DataFrame:
    """Adds the feature vector, dropping rows with a null or NaN feature
    (``VectorAssembler`` with ``handleInvalid='skip'``)."""
    assembler = VectorAssembler(inputCols=spec.feature_names, outputCol=out_col, handleInvalid="skip")
    return assembler.transform(df)


def feature_arrays(df: DataFrame, spec: RecordSpec, id_col: str = "record_id") -> DataFrame:
    """The id and the feature vector as ``array<double>`` in feature order."""
    return assemble(df.select(id_col, *spec.feature_names), spec) \
        .select(id_col, vector_to_array("features").alias("features"))


def record_keys(df: DataFrame, order_cols: list[str], prefix: str = "record_", out_col: str = "msg_key",
                buckets: int | None = None) -> DataFrame:
    """Adds a message key ``<prefix><i>``, ``i`` the dense 0-based position of
    the row in ``order_cols`` order (computed without a global sort)."""
    pos = dense_positions(df, order_cols, "__pos", buckets)
    return pos.withColumn(out_col, F.concat(F.lit(prefix), F.col("__pos").cast("string"))).drop("__pos")


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    """Rows per label value and their share of all rows."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("rows"))
    # One row per label value, so the window over all of them is tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(label_col, "rows", (F.col("rows") / total).alias("share"))


def spec_check(df: DataFrame, spec: RecordSpec, offset: int = 1) -> list[tuple]:
    """Compare a table's schema with the spec: per field (name, expected type,
    found type or None, position matches, all ok).  ``offset`` is the number of
    leading columns before the spec's first field (1 for a record id)."""
    cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    where = {name: (i, t) for i, (name, t) in enumerate(cols)}
    out = []
    for f in spec.ordered:
        found = where.get(f.name)
        found_type = found[1] if found else None
        pos_ok = bool(found) and found[0] - offset == f.position
        out.append((f.name, f.data_type, found_type, pos_ok, found_type == f.data_type and pos_ok))
    return out
