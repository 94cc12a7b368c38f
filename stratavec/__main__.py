"""Embed a graph from the command line: a Parquet edge table, or a random graph for a trial run."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from dataclasses import fields

from stratavec.options import Options, require_positive_ints
from stratavec.plans.embed import embed_graph, embed_random_graph
from stratavec.session import build_session
from stratavec.sources.catalog import table_files


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="stratavec", description=__doc__, allow_abbrev=False
    )
    parser.add_argument(
        "--edges",
        help="Parquet path with src and dst; without it a random graph is generated",
    )
    parser.add_argument(
        "--vertices",
        help="Parquet path with a vertex column, to add vertices without edges",
    )
    parser.add_argument(
        "--num-vertices",
        type=int,
        default=20,
        help="size of the random graph (default 20)",
    )
    parser.add_argument(
        "--num-edges",
        type=int,
        default=50,
        help="edges of the random graph (default 50)",
    )
    parser.add_argument(
        "--table",
        help="catalog table to overwrite with the vectors; without it nothing is saved",
    )
    parser.add_argument(
        "--output-dir",
        help="folder for the files of that table (default: in the warehouse)",
    )
    for field in fields(Options):
        arg_kwargs = {"type": int if field.default is None else type(field.default)}
        arg_kwargs = {"action": "store_true"} if field.default is False else arg_kwargs
        flag = f"--{field.name.replace('_', '-')}"
        parser.add_argument(
            flag, default=field.default, help="default: %(default)s", **arg_kwargs
        )
    args = parser.parse_args(argv)
    try:
        options = Options(
            **{field.name: getattr(args, field.name) for field in fields(Options)}
        )
        require_positive_ints(num_vertices=args.num_vertices, num_edges=args.num_edges)
    except ValueError as exc:
        parser.error(str(exc))
    if args.vertices and not args.edges:
        parser.error("--vertices needs --edges")

    spark = build_session()
    if args.edges:
        vertices = spark.read.parquet(args.vertices) if args.vertices else None
        result = embed_graph(
            spark.read.parquet(args.edges),
            vertices,
            options,
            args.table,
            args.output_dir,
        )
    else:
        result = embed_random_graph(
            spark,
            args.num_vertices,
            args.num_edges,
            options,
            args.table,
            args.output_dir,
        )
    print("\n".join(result.preview()))
    if args.table:
        print(
            f"Saved in {table_files(spark, args.table, args.output_dir)}",
            file=sys.stderr,
        )


if __name__ == "__main__":
    main()
