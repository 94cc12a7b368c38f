"""Resumable embedding runs, checkpointed after each level."""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, coalesce, col, count, expr, lit

from stratavec.functions.vectors import zeros
from stratavec.operators.blocks import join_trained_vectors
from stratavec.operators.hierarchy import Hierarchy
from stratavec.operators.levels import Level
from stratavec.options import Options
from stratavec.plans.embed import assemble_embedding, train_blocks
from stratavec.sources.versioned import VersionedTable

_LEVEL_SCHEMA = (
    "depth bigint, vertex bigint, run_no int, learned boolean, block array<double>"
)


class ResumableRun:
    """A single attempt of a run that checkpoints completed levels in `run_dir`.

    The constructor registers the attempt under the next `run_no`. It raises if a previous attempt used different
    options, levels or graph data. A level is complete once its write is committed. A failed write cleans up its
    own files. Uncommitted files left by a killed process are never read, and that level is retrained.
    """

    def __init__(
        self, hierarchy: Hierarchy, run_dir: str, options: Options = Options()
    ) -> None:
        self._spark = hierarchy.edges.sparkSession
        self._run_dir = run_dir
        self._options = options
        self._hierarchy = hierarchy.materialized()

        attempts = VersionedTable(
            self._spark, f"{run_dir}/starts", "run_no int, settings string"
        )
        settings = self._settings()
        last_attempt = attempts.read().first()
        if last_attempt is not None:
            stored_settings = json.loads(last_attempt.settings)
            if changed_keys := [
                name
                for name, value in json.loads(settings).items()
                if stored_settings.get(name) != value
            ]:
                raise ValueError(
                    f"cannot resume the run in {run_dir} with different {', '.join(changed_keys)}"
                )
        self.run_no = 1 if last_attempt is None else last_attempt.run_no + 1
        attempts.replace(
            self._spark.sql(
                "SELECT ? AS run_no, ? AS settings", [self.run_no, settings]
            )
        )

    def pending_levels(self) -> list[Level]:
        """Return the levels that no attempt has completed, in ascending order of depth."""
        return [
            level
            for level in self._hierarchy.levels
            if self._store(level.depth).latest_version() is None
        ]

    def train(self, max_levels: int | None = None) -> None:
        """Train and checkpoint the pending levels, or only the first `max_levels` of them."""
        for level in self.pending_levels()[:max_levels]:
            trained_blocks = train_blocks(self._hierarchy.edges, [level], self._options)
            self._store(level.depth).replace(
                join_trained_vectors(self._hierarchy.vertices, trained_blocks).select(
                    lit(level.depth).alias("depth"),
                    "vertex",
                    lit(self.run_no).alias("run_no"),
                    col("vector").isNotNull().alias("learned"),
                    coalesce("vector", zeros(level.dim)).alias("block"),
                )
            )

    def blocks(self) -> DataFrame:
        """Return (depth, vertex, run_no, learned, block) for every vertex and completed level."""
        depths = [level.depth for level in self._hierarchy.levels] or [1]
        return reduce(DataFrame.union, (self._store(depth).read() for depth in depths))

    def vectors(self) -> DataFrame:
        """Return (vertex, vector), identical to the output of `embed_hierarchy`. All levels must be complete."""
        if pending := self.pending_levels():
            raise ValueError(
                f"levels {[level.depth for level in pending]} are not trained yet"
            )
        # The blocks were trained in single precision, so casting to float for the shuffle is lossless.
        trained_blocks = (
            self.blocks()
            .filter("learned")
            .withColumn("vector", expr("CAST(block AS array<float>)"))
        )
        return assemble_embedding(self._hierarchy, trained_blocks, self._options)

    def _store(self, depth: int) -> VersionedTable:
        return VersionedTable(
            self._spark, f"{self._run_dir}/level_{depth}", _LEVEL_SCHEMA
        )

    def _settings(self) -> str:
        edge_hashes = self._hierarchy.edges.selectExpr(
            "xxhash64(depth, src, dst, src_region, dst_region) AS row"
        )
        hashes = edge_hashes.union(
            self._hierarchy.vertices.selectExpr("xxhash64(vertex)")
        )
        fingerprint = hashes.agg(count("*"), bit_xor("row")).first()
        return json.dumps(
            {
                **asdict(self._options),
                "levels": self._hierarchy.levels,
                "graph": list(fingerprint),
            }
        )
