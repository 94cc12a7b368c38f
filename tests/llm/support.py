"""Helpers that build small DataFrames and synthetic text for testing the training-data operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi nu ta se ri po va le".split(),
    "bb": "sch erk ung tz ach ber eit öf gen lich".split(),
    "cc": "при вет дом как сло во ми ру".split(),
}


def table(spark, rows, schema=DOCUMENT_SCHEMA):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def collect_records(df):
    return df.toArrow().to_pylist()


def read_records(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_data_dir(data_dir, **tables):
    """Write each table's rows to a Parquet file in `data_dir` and return the directory path."""
    for table_name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def generate_text(seed, num_words, language="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def reference_connected_components(nodes, edges):
    """Map each node to its connected component using min-label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels


def plan_uses_python(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
