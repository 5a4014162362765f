"""Feature schema: the expected type, shape and presence of each feature in an example."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from trainyard.sources import files

INT, FLOAT, BYTES = "int", "float", "bytes"

# Spark SQL value type for each feature kind.
VALUE_TYPES = {INT: "bigint", FLOAT: "float", BYTES: "string"}


def get_feature_kind(field: StructField) -> str:
    """Return the feature kind for a column, or raise ``TypeError`` if its type is unsupported."""
    data_type = field.dataType
    if isinstance(data_type, ArrayType):
        data_type = data_type.elementType
    if isinstance(data_type, IntegralType):
        return INT
    if isinstance(data_type, (FloatType, DoubleType)):
        return FLOAT
    if isinstance(data_type, StringType):
        return BYTES
    raise TypeError(
        f"column {field.name} has type {field.dataType.simpleString()}, "
        "but a feature is an integer, a float, a string or a list of these"
    )


@dataclass(frozen=True)
class Feature:
    """The type and constraints of a single feature.

    A ``scalar`` feature has at most one value and is read as a scalar column instead of an array.
    ``required`` means every example must have a value list, and ``fixed_length`` sets its exact length.
    Bytes must be UTF-8 and are read as strings unless ``binary`` is set. ``domain`` lists the values
    seen during schema inference; it is not enforced, because vocabularies handle unseen values.
    """

    name: str
    kind: str
    scalar: bool = True
    required: bool = False
    fixed_length: int | None = None
    binary: bool = False
    domain: tuple[str, ...] | None = None

    def __post_init__(self) -> None:
        if self.kind not in VALUE_TYPES:
            raise ValueError(
                f"feature {self.name}: kind must be one of {list(VALUE_TYPES)}"
            )
        if self.scalar and self.fixed_length not in (None, 1):
            raise ValueError(
                f"feature {self.name}: a scalar cannot have {self.fixed_length} values"
            )
        if self.domain is not None:
            object.__setattr__(self, "domain", tuple(self.domain))

    @property
    def value_type(self) -> str:
        return "binary" if self.binary else VALUE_TYPES[self.kind]

    @property
    def column_type(self) -> str:
        return self.value_type if self.scalar else f"array<{self.value_type}>"


@dataclass(frozen=True, init=False)
class FeatureSchema:
    """An ordered set of features, serialized as human-editable JSON."""

    features: tuple[Feature, ...]

    def __init__(self, features: Iterable[Feature] = ()):
        object.__setattr__(self, "features", tuple(features))
        if len(set(self.names)) < len(self.features):
            raise ValueError(f"feature names repeat: {self.names}")

    def __iter__(self) -> Iterator[Feature]:
        return iter(self.features)

    def __len__(self) -> int:
        return len(self.features)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self]

    def without(self, *names: str) -> FeatureSchema:
        return FeatureSchema(feature for feature in self if feature.name not in names)

    def with_optional_scalars(self) -> FeatureSchema:
        """Make every scalar feature optional, for readers that impute missing values themselves."""
        return FeatureSchema(
            (
                replace(feature, required=False, fixed_length=None)
                if feature.scalar
                else feature
            )
            for feature in self
        )

    def completed_by(self, declared: FeatureSchema) -> FeatureSchema:
        """Add the declared features missing from this schema, such as those that were always null."""
        return FeatureSchema([*self, *declared.without(*self.names)])

    def to_json(self) -> list[dict]:
        return [asdict(feature) for feature in self]

    @classmethod
    def from_json(cls, features: list[dict]) -> FeatureSchema:
        return cls(Feature(**feature) for feature in features)

    @classmethod
    def of_columns(cls, spark_schema: StructType) -> FeatureSchema:
        """Derive the feature schema for reading examples written with the given Spark schema."""
        return cls(
            Feature(
                field.name,
                get_feature_kind(field),
                scalar=not isinstance(field.dataType, ArrayType),
            )
            for field in spark_schema
        )

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the schema to a new JSON file and return its path."""
        files.write_json(spark, path, {"features": self.to_json()})
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureSchema:
        return cls.from_json(files.read_json(spark, path)["features"])
