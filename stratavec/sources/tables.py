"""Schemas and readers for a graph's Parquet tables, plus the derived views used by most jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stratavec.operators import corpus, embeddings, graph, hierarchy, regions
from stratavec.operators.levels import Level, read_levels
from stratavec.options import Options

SCHEMAS = {
    "edge_log": "src bigint, dst bigint, attr bigint, seen_at timestamp",
    "edge_lines": "line_id bigint, file_name string, line string",
    "vertex_list": "vertex bigint, category string, holdout boolean, watched boolean",
    "start_vertices": "vertex bigint",
    "hierarchy_levels": "depth bigint, dim int, zero_vector boolean",
    "vertex_regions": "vertex bigint, depth bigint, region_id bigint",
    "walk_log": "walk_id bigint, region_id bigint, path array<bigint>",
    "region_vectors": "vertex bigint, region_id bigint, vector array<double>",
    "region_models": "vertex bigint, region_id bigint, vector array<double>",
    "level_blocks": "vertex bigint, depth bigint, vector array<double>",
    "vertex_vectors": "vertex bigint, vector array<double>",
    "vector_updates": "update_id bigint, vertex bigint, vector array<double>, written_at timestamp",
    "link_examples": "pair_id bigint, src bigint, dst bigint, linked boolean, holdout boolean",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_partkey bigint",
}

# Vector dimensions of the published embedding (and its updates) and of the stored first-level models.
PUBLISHED_DIM = 64
REGION_DIM = 36


class GraphTables:
    """Reader for the tables in `data_dir`. Each table is a Parquet file or directory named `<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self._spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def sightings(self) -> DataFrame:
        """(src, dst) of the valid edge log rows, not deduplicated. Avoids a shuffle when duplicates are harmless."""
        return graph.filter_valid_edges(self.read("edge_log")).select("src", "dst")

    @cached_property
    def edges(self) -> DataFrame:
        """The distinct valid edges."""
        return self.sightings.distinct()

    @cached_property
    def listed(self) -> DataFrame:
        """The valid vertex ids in the `vertex_list` table."""
        return graph.valid_vertex_ids(self.read("vertex_list"))

    @cached_property
    def vertices(self) -> DataFrame:
        """The union of the edge endpoints and the vertices in `vertex_list`."""
        return graph.vertex_set(self.sightings, self.listed)

    @cached_property
    def levels(self) -> list[Level]:
        return read_levels(self.read("hierarchy_levels"))

    @cached_property
    def stored_labels(self) -> DataFrame:
        """The stored first-level (vertex, region_id) labels."""
        return (
            self.read("vertex_regions")
            .filter("depth = 1")
            .select("vertex", "region_id")
        )

    @cached_property
    def labels(self) -> DataFrame:
        """(vertex, region_id) for every current vertex; `region_id` is -1 if no label is stored."""
        return regions.label_vertices(self.vertices, self.stored_labels)

    @cached_property
    def labelled_edges(self) -> DataFrame:
        return regions.label_edges(self.edges, self.stored_labels)

    @cached_property
    def walkable(self) -> DataFrame:
        return regions.walkable_edges(self.labelled_edges)

    @cached_property
    def walk_starts(self) -> DataFrame:
        """(vertex, region_id) for every edge endpoint."""
        return regions.label_vertices(
            graph.vertex_set(self.sightings), self.stored_labels
        )

    @cached_property
    def hierarchy(self) -> hierarchy.Hierarchy:
        """The stored hierarchy applied to the current graph."""
        return hierarchy.restore_hierarchy(
            self.vertices, self.edges, self.read("vertex_regions"), self.levels
        )

    @cached_property
    def walks(self) -> DataFrame:
        """The valid stored walks, deduplicated."""
        return corpus.clean_walks(self.read("walk_log"))

    @cached_property
    def complete_walks(self) -> DataFrame:
        return corpus.complete_walks(self.walks, Options.walk_length)

    @cached_property
    def units(self) -> DataFrame:
        """(vertex, unit): the usable vectors of the published embedding, normalized to unit length."""
        return embeddings.normalize_vectors(self.read("vertex_vectors"), PUBLISHED_DIM)

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.read("lineitem").toDF("order_id", "line_no", "product")
