"""Broker messages: the landed envelope, input decoding and prediction messages.

A landed broker record has ``key`` and ``value`` bytes plus ``topic``,
``partition``, ``offset`` and ``timestamp``.  A record may have been landed
twice; those rows are identical, so every operator here first reduces its
rows to the columns it needs and then keeps one row per
(topic, partition, offset).  Projecting before de-duplicating keeps the
shuffle narrow (no message text crosses it unless the result needs it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstream.functions import json_fields as J
from vitalstream.spec import Field, RecordSpec

RECORD_ID = ["topic", "partition", "offset"]

# Defaults a prediction message takes for absent fields.
DEFAULT_ID = "N/A"
DEFAULT_PREDICTION = 0
DEFAULT_PROBABILITY = 0.0


def once_per_record(df: DataFrame) -> DataFrame:
    """One row per broker record (topic, partition, offset).

    Rows landed twice are identical copies, and so are their projections, so
    a plain ``distinct`` of the projected rows keeps one per record.  It runs
    as a hash aggregation with map-side reduction; ``dropDuplicates`` on the
    id columns would need ``first()`` of every other column, which forces a
    sort-based aggregation.  ``df`` must keep the three id columns.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"once_per_record needs the record id columns, missing {missing}")
    return df.distinct()


def with_text(df: DataFrame) -> DataFrame:
    """Adds ``key_text`` and ``value_text``: key and value bytes read as UTF-8."""
    return df.withColumn("key_text", F.col("key").cast("string")) \
             .withColumn("value_text", F.col("value").cast("string"))


def parse_values(df: DataFrame, names) -> DataFrame:
    """Adds ``doc`` (the named fields of the value, null when the value is
    unusable) and ``reason`` (why it is unusable: null_value, empty_value,
    not_json, not_object)."""
    parsed = J.with_parsed_object(with_text(df), F.col("value_text"), list(names))
    return J.with_columns_once(parsed, [J.value_reason(F.col("value"), F.col("value_text"), F.col("doc"))
                                        .alias("reason")])


def _vcol(f: Field) -> str:
    return f"v__{f.name}"


def staged_names(fields) -> list[str]:
    return [f"{p}__{f.name}" for f in fields for p in (("t", "d", "n", "m", "b") if f.data_type == "bigint" else ("t", "d", "n", "m"))]


def with_field_states(df: DataFrame, fields, doc: str = "doc", keep_doc: bool = False) -> DataFrame:
    """For each field adds ``kind__<name>`` (valid, missing, null, nan, fractional,
    other) and ``num__<name>`` (the JSON number as a double, or a long for ``bigint``
    fields, NaN kept; null for anything that is not a number).  The parsed ``doc`` is dropped unless
    ``keep_doc``, and so is the raw value, so later stages stay narrow.

    The variant of each field is projected once and its type and value are
    derived from that column, so each field is looked up and typed once.
    """
    fields = list(fields)
    base = [c for c in df.columns if c not in ("value", "value_text") and (keep_doc or c != doc)]
    df = df.select(*base, *[J.field(F.col(doc), f.name).alias(_vcol(f)) for f in fields])
    staged = []
    for f in fields:
        v = F.col(_vcol(f))
        staged += [
            F.schema_of_variant(v).alias(f"t__{f.name}"),
            F.try_variant_get(v, "$", "double").alias(f"d__{f.name}"),
            F.is_variant_null(v).alias(f"n__{f.name}"),
            v.isNull().alias(f"m__{f.name}"),
        ]
        if f.data_type == "bigint":  # a double holds whole numbers only up to 2^53
            staged.append(F.try_variant_get(v, "$", "bigint").alias(f"b__{f.name}"))
    df = df.select(*base, *staged)
    out = []
    for f in fields:
        t, d, n, m = (F.col(f"{p}__{f.name}") for p in ("t", "d", "n", "m"))
        is_num = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
        kind = (F.when(m, F.lit(J.MISSING))
                .when(n, F.lit(J.NULL))
                .when(~is_num, F.lit(J.OTHER))
                .when(F.isnan(d), F.lit(J.NAN)))
        if f.is_integral:
            whole = F.col(f"b__{f.name}") if f.data_type == "bigint" else d
            outside = whole.isNull() if f.data_type == "bigint" else (d < -(2**31)) | (d > 2**31 - 1)
            kind = kind.when((F.abs(d) == float("inf")) | (d % 1 != 0), F.lit(J.FRACTIONAL)).when(outside, F.lit(J.OTHER))
        out += [kind.otherwise(F.lit(J.VALID)).alias(f"kind__{f.name}"),
                F.when(is_num, F.col(f"b__{f.name}") if f.data_type == "bigint" else d).alias(f"num__{f.name}")]
    return J.with_columns_once(df.select(*base, *staged_names(fields)), out).drop(*staged_names(fields))


def typed(f: Field) -> Column:
    """Field ``f`` in its declared type, null unless valid."""
    return F.when(F.col(f"kind__{f.name}") == J.VALID, F.col(f"num__{f.name}").cast(f.spark_type)).alias(f.name)


def all_valid(fields) -> Column:
    cond = F.lit(True)
    for f in fields:
        cond = cond & (F.col(f"kind__{f.name}") == J.VALID)
    return cond


def decode_inputs(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """Landed input records with their value parsed and every spec field typed.

    Columns: topic, partition, offset, timestamp, key (text), reason (null when
    the value is a JSON object), the spec fields in declared types (null when
    invalid) and ``valid`` (all features valid).  Not yet one row per record.
    """
    parsed = parse_values(df, [f.name for f in spec.ordered]).select(
        "topic", "partition", "offset", "timestamp", F.col("key_text").alias("key"), "reason", "doc")
    states = with_field_states(parsed, spec.ordered)
    return states.select(
        "topic", "partition", "offset", "timestamp", "key", "reason",
        *[typed(f) for f in spec.ordered],
        (F.col("reason").isNull() & all_valid(spec.features)).alias("valid"),
        *[F.col(f"kind__{f.name}") for f in spec.ordered],
    )


def valid_rows(decoded: DataFrame, spec: RecordSpec) -> DataFrame:
    """The valid rows of ``decode_inputs`` output, with the label renamed to its
    output field name."""
    label = spec.label
    cols = ["topic", "partition", "offset", "timestamp", "key"] + [f.name for f in spec.ordered if f.role != "label"]
    sel = [F.col(c) for c in cols]
    if label is not None:
        sel.append(F.col(label.name).alias(label.output_field))
    return decoded.where("valid").select(*sel)


def scorable_inputs(df: DataFrame, spec: RecordSpec, dedupe: bool = True) -> DataFrame:
    """Usable input records whose features are all valid, one row per record,
    with the label renamed to its output field name.  ``dedupe=False`` is for
    micro-batches whose stream already dropped copies."""
    out = valid_rows(decode_inputs(df, spec), spec)
    return once_per_record(out) if dedupe else out


def rejected_rows(decoded: DataFrame, spec: RecordSpec) -> DataFrame:
    """Usable rows of ``decode_inputs`` output with at least one invalid
    feature: topic, partition, offset, key, the first invalid feature in
    feature order, its kind (missing, null, nan, fractional or other) and how
    many features are invalid."""
    first_field, first_kind = F.lit(None).cast("string"), F.lit(None).cast("string")
    for f in reversed(spec.features):
        k = F.col(f"kind__{f.name}")
        bad = k != J.VALID
        first_field = F.when(bad, F.lit(f.name)).otherwise(first_field)
        first_kind = F.when(bad, k).otherwise(first_kind)
    n_bad = sum(((F.col(f"kind__{f.name}") != J.VALID).cast("int") for f in spec.features), F.lit(0))
    return decoded.where(F.col("reason").isNull() & ~F.col("valid")).select(
        "topic", "partition", "offset", "key", first_field.alias("first_bad_field"),
        first_kind.alias("kind"), n_bad.cast("int").alias("bad_fields"))


def unusable_rows(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode_inputs`` output whose value is not a JSON object, with the reason."""
    return decoded.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "key", "reason")


def quarantine(df: DataFrame, dedupe: bool = True) -> DataFrame:
    """Landed records whose value is not a JSON object, with the reason."""
    parsed = parse_values(df, []).where(F.col("reason").isNotNull())
    out = parsed.select("topic", "partition", "offset", F.col("key_text").alias("key"), "reason")
    return once_per_record(out) if dedupe else out


def encode_prediction(spec: RecordSpec, key: str = "key", prediction: str = "predicted_death_event",
                      probability: str = "death_probability") -> Column:
    """The prediction message value: JSON with id (the key text), the spec's
    non-label fields, the class, the probability and the actual label, in that
    order; null fields are left out."""
    parts = [F.col(key).alias("id")]
    parts += [F.col(f.name).alias(f.output_field) for f in spec.ordered if f.role != "label"]
    parts += [F.col(prediction).cast("int").alias("predicted_death_event"),
              F.col(probability).cast("double").alias("death_probability")]
    if spec.label is not None:
        parts.append(F.col(spec.label.output_field).cast("int").alias(spec.label.output_field))
    return F.to_json(F.struct(*parts))


def decode_predictions(df: DataFrame, dedupe: bool = True) -> DataFrame:
    """Prediction messages with the monitor's defaults.

    Values that are not JSON objects are skipped.  Absent (or null) fields
    default to id 'N/A', predicted_death_event 0, death_probability 0.0 and
    actual_death_event null; ``has_prediction`` and ``has_probability`` tell
    whether the message itself held them.  Columns: topic, partition, offset,
    timestamp, key, id, predicted_death_event, death_probability,
    actual_death_event, has_prediction, has_probability.
    """
    names = ["id", "predicted_death_event", "death_probability", "actual_death_event"]
    parsed = J.with_parsed_object(with_text(df), F.col("value_text"), names).where(F.col("doc").isNotNull())
    pred_int = Field("predicted_death_event", 0, None, "int", "output", "predicted_death_event")
    actual_int = Field("actual_death_event", 0, None, "int", "output", "actual_death_event")
    prob = Field("death_probability", 0, None, "double", "output", "death_probability")
    staged = with_field_states(
        parsed.select("topic", "partition", "offset", "timestamp", F.col("key_text").alias("key"), "doc",
                      F.try_variant_get(J.field(F.col("doc"), "id"), "$", "string").alias("id_text")),
        [pred_int, actual_int, prob])
    has_pred = F.col("kind__predicted_death_event") == J.VALID
    has_prob = F.col("kind__death_probability").isin(J.VALID, J.NAN)
    out = staged.select(
        "topic", "partition", "offset", "timestamp", "key",
        F.coalesce(F.col("id_text"), F.lit(DEFAULT_ID)).alias("id"),
        F.when(has_pred, F.col("num__predicted_death_event").cast("int"))
         .otherwise(F.lit(DEFAULT_PREDICTION)).alias("predicted_death_event"),
        F.when(has_prob, F.col("num__death_probability"))
         .otherwise(F.lit(DEFAULT_PROBABILITY)).alias("death_probability"),
        typed(actual_int).alias("actual_death_event"),
        has_pred.alias("has_prediction"),
        has_prob.alias("has_probability"),
    )
    return once_per_record(out) if dedupe else out


def prediction_features(df: DataFrame, spec: RecordSpec) -> DataFrame:
    """Prediction messages that carry every feature as a valid number, with the
    features typed; used to rescore earlier predictions."""
    names = [f.output_field for f in spec.features] + ["death_probability"]
    parsed = J.with_parsed_object(with_text(df), F.col("value_text"), names).where(F.col("doc").isNotNull())
    prob = Field("death_probability", 0, None, "double", "output", "death_probability")
    out_fields = [Field(f.output_field, f.position, f.feature_index, f.data_type, f.role, f.output_field)
                  for f in spec.features]
    staged = with_field_states(parsed.select("topic", "partition", "offset", "doc"), out_fields + [prob])
    keep = all_valid(out_fields) & F.col("kind__death_probability").isin(J.VALID, J.NAN)
    return once_per_record(staged.where(keep).select(
        "topic", "partition", "offset",
        *[typed(f) for f in out_fields],
        F.col("num__death_probability").alias("death_probability"),
    ))
