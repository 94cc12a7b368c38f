"""A small synthetic dataset of edge cases: invalid IDs, duplicates, hub vertices, chains and malformed vectors."""

import math
import random
from datetime import datetime, timedelta, timezone
from itertools import pairwise

HUB, SINK, HUGE = 7, 50, 2**63 - 1
START = datetime(2025, 3, 10, tzinfo=timezone.utc)


def make_edge_case_rows():
    rng = random.Random(5)
    groups = {0: range(0, 16), 20: range(20, 32), -1: range(40, 46)}
    # Region 20 contains two communities so that an embedding has structure to learn.
    communities = {
        groups[0]: 0.35,
        groups[-1]: 0.35,
        range(20, 26): 0.7,
        range(26, 32): 0.7,
    }
    edges = [
        (a, b)
        for ids, density in communities.items()
        for a in ids
        for b in ids
        if rng.random() < density
    ]
    edges += [(vertex, HUB) for vertex in range(32)] + [
        (HUB, vertex) for vertex in range(0, 32, 2)
    ]
    edges += [(vertex, SINK) for vertex in range(0, 46, 5)] + [
        *pairwise([3, *range(100, 125)])
    ]
    edges += [
        (60, 60),
        (61, 62),
        (62, 61),
        (HUGE, 0),
        (1, HUGE),
        (HUGE - 1, HUGE),
        (2**53 + 1, 2**53),
        (41, 22),
    ]
    regions = {
        vertex: region
        for region, group in groups.items()
        for vertex in group
        if vertex != 44
    }
    regions |= {vertex: 0 for vertex in [SINK, HUGE, *range(100, 125)]} | {
        61: 61,
        62: 61,
        70: 70,
        999: 20,
    }
    ids = sorted({vertex for edge in edges for vertex in edge} | {70, 71})

    def random_timestamp(days=4):
        return (
            None
            if rng.random() < 0.1
            else START + timedelta(hours=rng.randrange(24 * days))
        )

    def random_vector(dim):
        values = [rng.randrange(-64, 65) / 64 for _ in range(dim)]
        malformed = [None, [], values[1:], values * 2, [0.0] * dim]
        malformed += [
            [invalid, *values[1:]] for invalid in (None, math.nan, math.inf, -math.inf)
        ]
        return rng.choice(malformed) if rng.random() < 0.2 else values

    def random_walk(length):
        path = [rng.choice(ids)]
        while len(path) < length and (
            successors := [b for a, b in edges if a == path[-1] and b < SINK]
        ):
            path.append(
                rng.choice(
                    [b for b in successors if regions.get(b) == regions.get(path[0])]
                    or successors
                )
            )
        return path

    edge_log = [
        (*edge, rng.choice([1, None]), random_timestamp())
        for edge in edges + rng.choices(edges, k=60)
    ]
    edge_log += [(2, HUB, 1, START)] * 150 + [
        (20, 31, 1, START + timedelta(days=5)),
        (61, 62, 1, None),
    ]
    edge_log += [
        (None, 1, 1, START),
        (80, None, None, None),
        (None, -1, 1, START),
        (-3, 81, 1, START),
        (-2, -2, 1, None),
    ]
    edge_log += [
        (4, 5, 1, datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=timezone.utc))
    ]

    paths = [
        random_walk(length) for length in [20] * 70 + [1, 2, 3, 19, 21, 36, 90] * 3
    ]
    paths += [paths[0]] * 25 + [
        None,
        [],
        [None],
        [-1],
        [999],
        [1, None] * 10,
        [2, -1] * 10,
        [60] * 20,
        [61, 62] * 10,
    ]
    walks = [
        (walk_id, regions.get(path[0], -1) if path else 0, path)
        for walk_id, path in enumerate(paths)
    ]
    walks += (
        walks[:5]
        + [walks[1]] * 60
        + [(900, 20, [61, 62] * 10), (901, 5, list(range(200, 220)))]
    )

    vertex_vectors = {vertex: random_vector(64) for vertex in [*ids[2:], 999, -5]}
    vertex_vectors |= {
        vertex: [0.5] * 32 + [-0.25] * 32 for vertex in [1, 2, 4, *range(100, 120)]
    }
    updates = [
        (
            update_id,
            rng.choice([HUB, HUB, None, -1, 500, *ids[:8]]),
            random_vector(64),
            START + timedelta(days=update_id % 3),
        )
        for update_id in range(70)
    ]
    labels = [(vertex, 1, region) for vertex, region in regions.items()]
    labels += [
        (vertex, depth, rng.choice([-1, 2, 21]))
        for depth in (2, 3, 5, 9)
        for vertex in ids[: 30 : depth - 1]
    ]
    dims_by_depth = {1: 36, 2: 3, 3: 0, 5: 2, 8: 1, 9: 4}
    blocks = [
        (vertex, depth, random_vector(dims_by_depth[depth]))
        for vertex, depth, _ in labels
        if rng.random() < 0.8
    ]
    models = [
        (vertex, region, random_vector(36))
        for vertex, region in [*regions.items(), (1, 20), (22, 0), (44, 0)]
    ]

    # Synthetic edge list lines, many of them deliberately malformed.
    lines = [
        "1\t2",
        " 01  002 x\r",
        "1 2\n",
        "1\r2",
        "1,2",
        "+1 2",
        "1 -2",
        "1.0 2",
        "1 2x",
        "# 1 2",
        "  #",
        "",
        " \t",
    ]
    lines += [
        None,
        "3",
        "٣ ٤",
        "3 4",
        "3 4 ",
        "3\x0b4",
        f"{HUGE} 0",
        f"{HUGE + 1} 0",
        "0" * 9000 + "5 5",
    ]
    line_items = [
        (rng.randrange(12), rng.randrange(5), rng.randrange(25)) for _ in range(60)
    ]
    line_items += [(99, line // 2, line % 23) for line in range(60)] + line_items[:9]
    line_items += [
        (30, 1, 4),
        (30, 2, 4),
        (31, 1, 90),
        (32, None, 91),
        (32, 1, None),
        (32, 2, -4),
        (32, 3, 92),
    ]

    return {
        "edge_log": rng.sample(edge_log, len(edge_log)),
        "edge_lines": [
            (line_number, "aAb"[line_number % 3], line)
            for line_number, line in enumerate(lines * 2)
        ],
        "vertex_list": [
            (
                vertex,
                rng.choice(["a", "A", "a ", "", None]),
                rng.random() < 0.3,
                rng.random() < 0.3,
            )
            for vertex in [*ids[3:], -5]
        ],
        "start_vertices": [(0,), (0,), (21,), (70,), (999,), (-5,), (None,)],
        "hierarchy_levels": [
            (5, 2, True),
            (1, 36, False),
            (3, 0, True),
            (2, 3, False),
            (8, 1, False),
            (4, -1, False),
        ],
        "vertex_regions": labels,
        "walk_log": walks,
        "region_vectors": models + models[:6],
        "region_models": models + models[:6],
        "level_blocks": blocks + blocks[:6],
        "vertex_vectors": list(vertex_vectors.items()),
        "vector_updates": updates + updates[:9],
        "link_examples": [
            (
                example_id,
                *rng.choices([None, 998, HUB, *ids], k=2),
                rng.choice([True, False, None]),
                example_id % 4 == 0,
            )
            for example_id in range(200)
        ],
        "lineitem": line_items,
    }
