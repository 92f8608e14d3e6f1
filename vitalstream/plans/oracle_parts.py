"""Reusable pieces of the reference SQL that the jobs are tested against.

The SQL runs in DuckDB over the same tables, registered as views under their
table names.  It states the expected result independently of the Spark plans.
"""

# Feature columns in feature order, as a DuckDB list of doubles.
FEATURES = ("age, anaemia, creatinine_phosphokinase, diabetes, ejection_fraction, high_blood_pressure, "
            "platelets, serum_creatinine, serum_sodium, sex, smoking")

VALID_RECORD = """
    age IS NOT NULL AND NOT isnan(age) AND anaemia IS NOT NULL AND creatinine_phosphokinase IS NOT NULL
    AND diabetes IS NOT NULL AND ejection_fraction IS NOT NULL AND high_blood_pressure IS NOT NULL
    AND platelets IS NOT NULL AND NOT isnan(platelets) AND serum_creatinine IS NOT NULL
    AND NOT isnan(serum_creatinine) AND serum_sodium IS NOT NULL AND sex IS NOT NULL AND smoking IS NOT NULL
"""


def forest_walk(source: str, id_cols: str) -> str:
    """CTE text: ``leaves(<ids>, tree_id, node_id, share)``, the leaf each row of
    ``source`` reaches in each tree.  ``source`` must expose ``x DOUBLE[]``."""
    return f"""
nodes AS (
  SELECT DISTINCT tree_id, node_id, left_child, right_child, split.feature_index AS f,
         split.left_categories_or_threshold[1] AS thr,
         impurity_stats[2] / (impurity_stats[1] + impurity_stats[2]) AS share
  FROM forest_nodes),
walk AS (
  SELECT {id_cols}, s.x, n.tree_id, n.node_id, n.left_child, n.right_child, n.f, n.thr, n.share
  FROM {source} s JOIN nodes n ON n.node_id = 0
  UNION ALL
  SELECT {', '.join('w.' + c.strip() for c in id_cols.split(','))}, w.x, c.tree_id, c.node_id, c.left_child,
         c.right_child, c.f, c.thr, c.share
  FROM walk w JOIN nodes c ON c.tree_id = w.tree_id
   AND c.node_id = CASE WHEN w.x[w.f + 1] <= w.thr THEN w.left_child ELSE w.right_child END
  WHERE w.left_child >= 0),
leaves AS (SELECT {id_cols}, tree_id, node_id, share FROM walk WHERE left_child < 0)"""


def scored_records() -> str:
    """CTEs ending in ``scored(record_id, label, probability)`` over valid clinical records."""
    return f"""WITH RECURSIVE rec AS (
  SELECT record_id, DEATH_EVENT AS label, [{FEATURES}]::DOUBLE[] AS x
  FROM clinical_records WHERE {VALID_RECORD}),
{forest_walk('rec', 'record_id')},
scored AS (
  SELECT r.record_id, r.label, p.probability FROM rec r
  JOIN (SELECT record_id, sum(share ORDER BY tree_id) / count(*) AS probability FROM leaves GROUP BY record_id) p
  USING (record_id))"""


# Landed input records, one per broker record, with the value parsed as a JSON object or null.
INPUT_DOCS = """
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM input_messages),
txt AS (SELECT *, decode(value) AS value_text, decode(key) AS key_text FROM recs),
docs AS (SELECT *, CASE WHEN json_valid(value_text) AND json_type(TRY_CAST(value_text AS JSON)) = 'OBJECT'
                        THEN TRY_CAST(value_text AS JSON) END AS doc FROM txt)"""

PREDICTION_DOCS = INPUT_DOCS.replace("input_messages", "prediction_messages")


def kind(field: str, integral: bool, doc: str = "doc") -> str:
    """SQL for the state of one JSON field: valid, missing, null, nan, fractional or other."""
    t = f"json_type({doc}, '$.\"{field}\"')"
    v = f"TRY_CAST({doc} ->> '$.\"{field}\"' AS DOUBLE)"
    frac = (f"WHEN isinf({v}) OR {v} <> floor({v}) THEN 'fractional' "
            f"WHEN {v} < -2147483648 OR {v} > 2147483647 THEN 'other' ") if integral else ""
    return (f"CASE WHEN {t} IS NULL THEN 'missing' WHEN {t} = 'NULL' THEN 'null' "
            f"WHEN {t} NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'other' "
            f"WHEN isnan({v}) THEN 'nan' {frac}ELSE 'valid' END")


def number(field: str, doc: str = "doc") -> str:
    """SQL for a JSON number field as a double (NaN kept), null for anything else."""
    t = f"json_type({doc}, '$.\"{field}\"')"
    return (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN TRY_CAST({doc} ->> '$.\"{field}\"' AS DOUBLE) END")


# Clinical record fields with (name, integral, SQL type) in column order.
SPEC_FIELDS = [
    ("age", False, "DOUBLE"), ("anaemia", True, "INTEGER"), ("creatinine_phosphokinase", True, "INTEGER"),
    ("diabetes", True, "INTEGER"), ("ejection_fraction", True, "INTEGER"), ("high_blood_pressure", True, "INTEGER"),
    ("platelets", False, "DOUBLE"), ("serum_creatinine", False, "DOUBLE"), ("serum_sodium", True, "INTEGER"),
    ("sex", True, "INTEGER"), ("smoking", True, "INTEGER"), ("time", True, "INTEGER"),
    ("DEATH_EVENT", True, "INTEGER"),
]
FEATURE_FIELDS = SPEC_FIELDS[:11]


def typed(field: str, integral: bool, sql_type: str, doc: str = "doc") -> str:
    return f"CASE WHEN {kind(field, integral, doc)} = 'valid' THEN CAST({number(field, doc)} AS {sql_type}) END"


def all_features_valid(doc: str = "doc") -> str:
    return " AND ".join(f"({kind(n, i, doc)} = 'valid')" for n, i, _ in FEATURE_FIELDS)


def decoded_predictions_cte() -> str:
    """CTE ``dec``: prediction messages decoded with the monitor's defaults."""
    return PREDICTION_DOCS + f""",
dec AS (
  SELECT "partition", "offset", "timestamp", key_text AS key,
         COALESCE(CASE WHEN json_type(doc, '$.id') = 'VARCHAR' THEN doc ->> '$.id' END, 'N/A') AS id,
         COALESCE({typed('predicted_death_event', True, 'INTEGER')}, 0) AS predicted_death_event,
         CASE WHEN {kind('death_probability', False)} IN ('valid', 'nan')
              THEN {number('death_probability')} ELSE 0.0 END AS death_probability,
         {typed('actual_death_event', True, 'INTEGER')} AS actual_death_event,
         {kind('predicted_death_event', True)} = 'valid' AS has_prediction,
         {kind('death_probability', False)} IN ('valid', 'nan') AS has_probability
  FROM docs WHERE doc IS NOT NULL)"""


def exact_auc_sql(source: str, score: str, label: str) -> str:
    """SELECT rows, positives, negatives, auc over ``source``."""
    return f"""
per AS (SELECT {score} AS s, sum(CASE WHEN {label} = 1 THEN 1 ELSE 0 END) AS pos,
               sum(CASE WHEN {label} = 0 THEN 1 ELSE 0 END) AS neg
        FROM {source} WHERE {score} IS NOT NULL AND {label} IN (0, 1) GROUP BY 1),
cum AS (SELECT *, COALESCE(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  AS neg_before FROM per)
SELECT CAST(COALESCE(sum(pos), 0) + COALESCE(sum(neg), 0) AS BIGINT) AS rows,
       CAST(COALESCE(sum(pos), 0) AS BIGINT) AS positives, CAST(COALESCE(sum(neg), 0) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_before + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
FROM cum"""
