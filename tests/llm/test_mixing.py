import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from stratavec.llm import jobs
from stratavec.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.support import collect_records, plan_uses_python, read_records, table
from tests.support import collect_by_key, override_spark_conf, collect_tuples

DOC_SIZE_SCHEMA = "doc_id bigint, source string, tokens bigint"
WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, volume, max_repeats):
    capped = {}
    while len(capped) < len(sizes):
        remaining, uncapped = (
            volume * sum(sizes.values()) - sum(capped.values()),
            sizes - capped.keys(),
        )
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        caps = {source: max_repeats * sizes[source] for source in uncapped}
        newly_capped = {
            source: cap for source, cap in caps.items() if targets[source] > cap
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
    return capped


def assert_systematic_sample(rows):
    """Assert that copy counts are the sampling rate rounded up or down, and each source is within its largest document's size of its target."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    for group in by_source.values():
        target = group[0]["target"]
        rate = target / (group[0]["source_size"] or 1)
        assert all(abs(row["copies"] - rate) < 1 for row in group)
        assert abs(sum(row["copies"] for row in group) - rate * len(group)) < 1 + 1e-6
        assert abs(sum(row["copies"] * row["size"] for row in group) - target) <= max(
            row["size"] for row in group
        )


def test_iteratively_redistributes_excess_from_capped_sources(spark, as_if_large):
    rows = [
        (index, "a" if index < 10 else "b" if index < 110 else "c", 10)
        for index in range(400)
    ]
    weights = table(spark, [("a", 5), ("b", 2), ("c", 1)], WEIGHT_SCHEMA)
    planned = plan_mix(
        table(spark, rows, DOC_SIZE_SCHEMA), weights, 1.5, 2, col("tokens")
    )
    assert collect_by_key(planned.select("source", "target").distinct()) == {
        "a": 200,
        "b": 2000,
        "c": 3800,
    }
    assert collect_by_key(planned.groupBy("source").sum("copies")) == {
        "a": 20,
        "b": 200,
        "c": 380,
    }
    assert not plan_uses_python(planned)


def test_sampling_depends_on_seed_not_partitioning(spark):
    documents = table(
        spark,
        [
            (index, "hot" if index % 9 else "rare", 1 + index % 7)
            for index in range(900)
        ],
        DOC_SIZE_SCHEMA,
    )
    weights = table(spark, [("hot", 3), ("rare", 1)], WEIGHT_SCHEMA)

    def collect_plan(df, seed):
        return sorted(
            collect_records(plan_mix(df, weights, 0.6, 3, col("tokens"), seed)),
            key=lambda row: row["doc_id"],
        )

    baseline = collect_plan(documents, 1)
    assert_systematic_sample(baseline)
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert collect_plan(documents.repartition(5), 1) == baseline
    assert collect_plan(documents, 2) != baseline


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t", "blank"),
        (3, "x\xa0y z\x0bw", "a"),
        (3, "x\xa0y z\x0bw", "a"),
    ]
    rows += [(None, "word " * 200_000, None), (5, "unweighted", "Z")]
    schema = "doc_id bigint, text string, source string, size string, pool int"
    documents = table(spark, [(*row, "x", 7) for row in rows], schema)
    weights = table(
        spark,
        [("a", 1), ("blank", 1), (None, 1), ("absent", 9), ("Z", None)],
        WEIGHT_SCHEMA,
    )
    planned = plan_mix(documents, weights, volume=5, max_repeats=2)
    assert planned.columns == [
        "doc_id",
        "text",
        "source",
        "pool",
        "size",
        "source_size",
        "target",
        "copies",
    ]
    assert Counter(row[:1] + row[4:] for row in collect_tuples(planned)) == Counter(
        [(1, 0, 6, 12, 2), (2, 0, 0, 0, 0), *[(3, 3, 6, 12, 2)] * 2]
        + [(None, 200_000, 200_000, 400_000, 2), (5, 1, 1, 0, 0)]
    )
    mixed = mix_sources(documents, weights, volume=5, max_repeats=2)
    assert Counter(collect_tuples(mixed)) == Counter(
        (*rows[index], "x", 7) for index in (0, 2, 3, 4) * 2
    )
    assert collect_by_key(assign_cyclic_weights(documents, [5, 2, 1])) == {
        "Z": 5,
        "a": 2,
        "blank": 1,
        None: 5,
    }
    assert (
        collect_tuples(
            mix_sources(
                documents.limit(0), assign_cyclic_weights(documents.limit(0), [1])
            )
        )
        == []
    )


def test_sample_corpus_meets_source_targets(spark, data_dir):
    word_counts, sizes = {}, Counter()
    for row in read_records(data_dir, "documents"):
        word_counts[row["doc_id"]] = len(
            re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        )
        sizes[row["source"]] += word_counts[row["doc_id"]]
    targets = reference_targets(
        dict(sizes),
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))},
        1.5,
        2,
    )
    actual = collect_records(jobs.mix_documents(spark, data_dir))
    assert sorted((row["doc_id"], row["size"]) for row in actual) == sorted(
        word_counts.items()
    )
    assert {row["source"]: row["target"] for row in actual} == pytest.approx(targets)
    assert all(
        row["taken"] == row["copies"] * row["size"] <= 2 * row["size"] for row in actual
    )
    assert_systematic_sample(actual)

    sampling_exprs = (
        "xxhash64(42, doc_id)",
        "doc_id",
        "source",
        f"pmod(xxhash64(42, 'offset', source), {10**12})",
    )
    hash_ordered = sorted(
        collect_tuples(
            jobs.read_table(spark, data_dir, "documents").selectExpr(*sampling_exprs)
        )
    )
    running_totals, copies = {}, {}
    for _, doc_id, source, offset in sorted(
        hash_ordered, key=lambda row: word_counts[row[1]]
    ):
        start = running_totals.get(source, offset)
        running_totals[source] = start + round(targets[source] / sizes[source] * 10**12)
        copies[doc_id] = running_totals[source] // 10**12 - start // 10**12
    assert {row["doc_id"]: row["copies"] for row in actual} == copies
