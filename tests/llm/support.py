"""Test DataFrame helpers and brute-force reference implementations shared by the operator tests."""

import pyarrow as pa
from hypothesis import settings
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

thorough_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def table(spark, schema_ddl, rows, *colliding_columns):
    """Build a DataFrame, adding columns whose names collide with those used by the operator under test."""
    schema = StructType.fromDDL(schema_ddl)
    data = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(data).withColumns(
        {name: lit("clash") for name in colliding_columns}
    )


def reference_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
