"""Configuration for an embedding run, validated on construction before any Spark job starts."""

from __future__ import annotations

import math
from dataclasses import dataclass

DEFAULT_SEED = 42


def require_positive_ints(**values: int) -> None:
    """Raise ValueError unless every value is a positive integer."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
            raise ValueError(f"{name} must be a positive integer, got {value!r}")


def require_positive(**values: float) -> None:
    """Raise ValueError unless every value is positive and finite."""
    for name, value in values.items():
        if not 0 < value < math.inf:
            raise ValueError(f"{name} must be positive and finite, got {value!r}")


def require_choice(name: str, value: str, choices: tuple[str, ...]) -> None:
    """Raise ValueError unless `value` is one of `choices`."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, got {value!r}")


@dataclass(frozen=True)
class Options:
    """Parameters for graph partitioning, walk sampling and training.

    Attributes:
        regions: number of start vertices, and therefore regions, per level.
        dim: dimension of the final vector, divided among the levels.
        vertex_limit: a level with at most this many vertices is the last and is not partitioned.
        min_dim: a level with a smaller dimension is the last, is not partitioned, and is flagged as narrow.
        border: which vertices are passed to the next level: the "endpoints" of cut edges, or "all".
        max_hops: maximum number of hops a region may grow from its start vertex; None for no limit.
        zero_tail: zero-fill a level flagged as narrow instead of training it.
        walk_length: number of vertices in a complete walk.
        walks_per_vertex: number of walks started from each vertex.
        p: return parameter; returning to the previous vertex has weight 1/p.
        q: in-out parameter; moving away from the previous vertex's neighbours has weight 1/q.
        sampler: "single" samples one successor per step; "forking" samples each successor independently.
        paths_per_edge: maximum number of forking paths that may share a last edge.
        distinct_walks: deduplicate walks by path before training.
        max_walks: maximum number of training walks per region; None for no limit.
        window: context window size, as the maximum distance between two positions in a walk.
        negatives: number of negative samples per context vertex.
        epochs: number of training passes over the walks.
        waves: number of times a region's shards synchronize their models. Increase for regions with thousands of shards.
        learning_rate: initial learning rate per vertex visit; decays to a tenth of this value during training.
        min_count: minimum visits for a vertex to get a vector; less frequent vertices are removed from the walks first.
        missing: how to handle vertices without a trained vector: "zero", "drop" or "error".
        seed: random seed for all sampling.
    """

    regions: int = 5
    dim: int = 128
    vertex_limit: int = 10
    min_dim: int = 10
    border: str = "endpoints"
    max_hops: int | None = None
    zero_tail: bool = False

    walk_length: int = 20
    walks_per_vertex: int = 10
    p: float = 1.0
    q: float = 1.0
    sampler: str = "single"
    paths_per_edge: int = 20
    distinct_walks: bool = False
    max_walks: int | None = None

    window: int = 5
    negatives: int = 5
    epochs: int = 1
    waves: int = 2
    learning_rate: float = 0.8
    min_count: int = 1
    missing: str = "zero"

    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        int_fields = [
            "regions",
            "dim",
            "vertex_limit",
            "min_dim",
            "walk_length",
            "walks_per_vertex",
        ]
        int_fields += [
            "paths_per_edge",
            "window",
            "negatives",
            "epochs",
            "waves",
            "min_count",
        ]
        int_fields += [
            name
            for name in ("max_hops", "max_walks")
            if getattr(self, name) is not None
        ]
        require_positive_ints(**{name: getattr(self, name) for name in int_fields})
        require_positive(p=self.p, q=self.q, learning_rate=self.learning_rate)
        require_choice("border", self.border, ("endpoints", "all"))
        require_choice("sampler", self.sampler, ("single", "forking"))
        require_choice("missing", self.missing, ("zero", "drop", "error"))

    @property
    def biased(self) -> bool:
        """Whether walks are second-order, i.e. each step depends on the previous vertex."""
        return self.p != 1 or self.q != 1
