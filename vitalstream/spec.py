"""The record spec: which fields a record has, their types, and their roles.

Training, message decoding, scoring and encoding all take one ``RecordSpec``
so that the batch table, the input messages and the prediction messages
agree on names, types and feature order.  The spec normally comes from the
``record_fields`` table; ``RecordSpec.clinical()`` is the built-in spec of the
clinical outcome records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T


_SPARK_TYPES = {"int": T.IntegerType(), "double": T.DoubleType(), "bigint": T.LongType()}


@dataclass(frozen=True)
class Field:
    name: str
    position: int
    feature_index: int | None
    data_type: str
    role: str
    output_field: str

    @property
    def spark_type(self) -> T.DataType:
        try:
            return _SPARK_TYPES[self.data_type]
        except KeyError:
            raise ValueError(f"field {self.name!r} has unsupported type {self.data_type!r}") from None

    @property
    def is_integral(self) -> bool:
        return self.data_type in ("int", "bigint")


@dataclass(frozen=True)
class RecordSpec:
    fields: tuple[Field, ...]

    def __post_init__(self) -> None:
        names = [f.name for f in self.fields]
        if len(set(names)) != len(names):
            raise ValueError("record spec has a repeated field name")
        feats = sorted(f.feature_index for f in self.fields if f.role == "feature")
        if feats != list(range(len(feats))):
            raise ValueError("feature indexes must be 0..k-1 without gaps")
        if len([f for f in self.fields if f.role == "label"]) > 1:
            raise ValueError("record spec has more than one label")

    # -- views -------------------------------------------------------------
    @property
    def ordered(self) -> tuple[Field, ...]:
        """All fields in column position order."""
        return tuple(sorted(self.fields, key=lambda f: f.position))

    @property
    def features(self) -> tuple[Field, ...]:
        """Feature fields in feature order (the order of the model's vector)."""
        return tuple(sorted((f for f in self.fields if f.role == "feature"), key=lambda f: f.feature_index))

    @property
    def feature_names(self) -> list[str]:
        return [f.name for f in self.features]

    @property
    def label(self) -> Field | None:
        found = [f for f in self.fields if f.role == "label"]
        return found[0] if found else None

    @property
    def passthrough(self) -> tuple[Field, ...]:
        return tuple(f for f in self.ordered if f.role == "passthrough")

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def struct_type(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, True) for f in self.ordered])

    # -- constructors --------------------------------------------------------
    @classmethod
    def from_rows(cls, rows) -> "RecordSpec":
        return cls(tuple(
            Field(
                name=r["name"],
                position=int(r["position"]),
                feature_index=None if r["feature_index"] is None else int(r["feature_index"]),
                data_type=r["data_type"],
                role=r["role"],
                output_field=r["output_field"],
            )
            for r in rows
        ))

    @classmethod
    def from_table(cls, df: DataFrame) -> "RecordSpec":
        """Read the spec from a ``record_fields``-shaped table (a few rows of metadata)."""
        rows = df.select("name", "position", "feature_index", "data_type", "role", "output_field").collect()
        return cls.from_rows([r.asDict() for r in rows])

    @classmethod
    def clinical(cls) -> "RecordSpec":
        """Spec of the clinical outcome records."""
        # Field names and types in column order: 11 features, the follow-up time, the label.
        layout = [
            ("age", "double"), ("anaemia", "int"), ("creatinine_phosphokinase", "int"),
            ("diabetes", "int"), ("ejection_fraction", "int"), ("high_blood_pressure", "int"),
            ("platelets", "double"), ("serum_creatinine", "double"), ("serum_sodium", "int"),
            ("sex", "int"), ("smoking", "int"), ("time", "int"), ("DEATH_EVENT", "int"),
        ]
        fields = []
        for pos, (name, dtype) in enumerate(layout):
            if name == "time":
                fields.append(Field(name, pos, None, dtype, "passthrough", name))
            elif name == "DEATH_EVENT":
                fields.append(Field(name, pos, None, dtype, "label", "actual_death_event"))
            else:
                fields.append(Field(name, pos, pos, dtype, "feature", name))
        return cls(tuple(fields))
