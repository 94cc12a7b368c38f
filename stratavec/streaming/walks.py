"""Streaming jobs that count vertex visits in incoming walks and refresh stored walks as the graph grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stratavec.functions.paths import is_well_formed
from stratavec.operators.corpus import complete_walks, visit_counts
from stratavec.operators.joins import lookup_join
from stratavec.operators.regions import (
    non_isolated_vertices,
    label_edges,
    walkable_edges,
)
from stratavec.options import DEFAULT_SEED, Options
from stratavec.sources.versioned import latest_version_merge, merge_with_aggregates
from stratavec.streaming.base import StreamJob, deduplicate_stream
from stratavec.streaming.edges import new_edges
from stratavec.streaming.successors import SuccessorIndex
from stratavec.workspace import materialize, row_count


class WalkVocabularyJob(StreamJob):
    """Maintains (region_id, vertex, freq, walks, ready) over complete walks, deduplicated by `walk_id`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        walk_length: int = Options.walk_length,
        min_count: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self._options = Options(walk_length=walk_length, min_count=min_count)
        merge_fn = merge_with_aggregates(
            ["region_id", "vertex"], freq="sum", walks="sum"
        )
        self.visits = self.table(
            "visits",
            "region_id bigint, vertex bigint, freq bigint, walks bigint",
            merge_fn,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        walks_df = complete_walks(
            stream_df.filter(is_well_formed("path")), self._options.walk_length
        )
        return deduplicate_stream(walks_df, ["walk_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.visits.upsert(visit_counts(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.visits.read().selectExpr(
            "*", f"freq >= {self._options.min_count} AS ready"
        )


class WalkRefreshJob(StreamJob):
    """Maintains one uniform random walk per vertex, as (start_vertex, region_id, path), as new edges arrive.

    Each walk is truncated at its first visit to a vertex that gained a successor, then resampled from there. Up to
    that point the old and new graphs have the same transition probabilities, so the result has exactly the same
    distribution as a walk on the new graph. Unaffected walks are neither read nor rewritten: the `visits` table is
    an inverted index from each vertex to the walks that step out of it.
    """

    def __init__(
        self,
        labels_df: DataFrame,
        folder: str | None = None,
        walk_length: int = Options.walk_length,
        seed: int = DEFAULT_SEED,
    ) -> None:
        super().__init__(labels_df.sparkSession, folder)
        self._labels = labels_df
        self._options = Options(walk_length=walk_length, seed=seed)
        self.graph = SuccessorIndex(self.spark, f"{self.folder}/graph")
        schema = "start_vertex bigint, region_id bigint, path array<bigint>"
        self.walks = self.table(
            "walks", schema, latest_version_merge(["start_vertex"]), "start_vertex"
        )
        schema = "src bigint, start_vertex bigint"
        self.visits = self.table(
            "visits",
            schema,
            latest_version_merge(["start_vertex"]),
            "src",
            "start_vertex",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return new_edges(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not row_count(batch_df):
            return
        labeled_df = materialize(label_edges(batch_df, self._labels))
        self.graph.append(walkable_edges(labeled_df), batch_id)
        changed_src_df = materialize(
            walkable_edges(labeled_df).select("src").distinct()
        )
        starts_df = non_isolated_vertices(labeled_df).selectExpr(
            "vertex AS start_vertex", "region_id", "array(vertex) AS path"
        )

        # Stale index entries only add false positives, which are filtered out by checking the current walks.
        candidates_df = self.visits.unmerged(batch_id, only=changed_src_df).select(
            "start_vertex"
        )
        candidates_df = materialize(
            candidates_df.union(starts_df.select("start_vertex"))
        )
        existing_df = materialize(self.walks.read(batch_id, only=candidates_df))
        affected_df = existing_df.join(
            self._first_visits(existing_df, changed_src_df), "start_vertex"
        )
        prefixes_df = affected_df.selectExpr(
            "start_vertex", "region_id", "slice(path, 1, place + 1) AS path"
        )
        prefixes_df = prefixes_df.union(
            starts_df.join(existing_df, "start_vertex", "left_anti")
        ).withColumn("rep", lit(batch_id))
        resampled_df = self.graph.continue_walks(
            prefixes_df, self._options, self._labels
        )
        self.visits.upsert(self._departures(resampled_df), batch_id)
        self.walks.upsert(resampled_df, batch_id)

    def result(self) -> DataFrame:
        return self.walks.read()

    def _first_visits(
        self, walks_df: DataFrame, changed_src_df: DataFrame
    ) -> DataFrame:
        """Return (start_vertex, place): the index of each walk's first visit to a changed src with steps remaining."""
        affected_df = lookup_join(
            self._departures(walks_df), changed_src_df, ["src"], "inner"
        )
        return affected_df.groupBy("start_vertex").agg(F.min("place").alias("place"))

    def _departures(self, walks_df: DataFrame) -> DataFrame:
        explode_expr = f"posexplode(slice(path, 1, {self._options.walk_length - 1})) AS (place, src)"
        return walks_df.selectExpr("start_vertex", explode_expr)
