import zlib
from collections import Counter, defaultdict

import pytest

from stratavec.llm import jobs
from stratavec.llm.sharding import SlotMap, write_shards
from tests.llm.support import collect_records, plan_uses_python, read_records, table
from tests.support import collect_by_key, collect_tuples


def shard_bytes(rows):
    totals = Counter()
    for row in rows:
        totals[row["shard"]] += len((row["text"] or "").encode()) + 8
    return totals


def assert_contiguous(rows, column="position"):
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row["shard"]].append(row[column])
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_rebalance_minimizes_data_movement_and_retains_earlier_versions(
    spark, tmp_path
):
    documents = table(
        spark,
        [
            (index, "copy" * 20 if index % 3 else "é" * (index % 150))
            for index in range(4000)
        ],
    )
    slot_map = SlotMap(spark, str(tmp_path), slots=2048)
    assignments = []
    for version, num_shards in enumerate([6, 7, 7, 4]):
        assert slot_map.rebalance(documents, num_shards) == version
        rows = collect_records(slot_map.assign(documents))
        totals = shard_bytes(rows)
        assert totals == pytest.approx(
            dict.fromkeys(range(num_shards), totals.total() / num_shards), rel=0.005
        )
        assert_contiguous(rows)
        assignments.append({row["doc_id"]: row["shard"] for row in rows})

    def moved_fraction(version):
        return (
            sum(
                row["bytes"]
                for row in collect_records(slot_map.moves(version - 1, version))
            )
            / totals.total()
        )

    assert [moved_fraction(version) for version in (1, 2, 3)] == pytest.approx(
        [1 / 7, 0, 3 / 7], rel=0.02
    )
    reopened = SlotMap(spark, str(tmp_path), slots=2048)
    assert (
        collect_by_key(reopened.assign(documents, version=0).select("doc_id", "shard"))
        == assignments[0]
    )
    assert {shard for _, shard, _ in collect_tuples(reopened.read())} == set(range(4))
    with pytest.raises(ValueError, match="does not have 64 slots"):
        SlotMap(spark, str(tmp_path), slots=64)
    with pytest.raises(ValueError, match="no such version"):
        reopened.read(4)


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 2_000_000),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
    ]
    documents = table(
        spark,
        [(*row, "s", "k") for row in rows],
        "doc_id bigint, text string, shard string, key string",
    )
    slot_map = SlotMap(spark, str(tmp_path / "map"))
    assigned = slot_map.assign(documents, slot_map.rebalance(documents, 2))
    assert assigned.columns == [
        "doc_id",
        "text",
        "key",
        "virtual_slot",
        "shard",
        "position",
    ]
    assert not plan_uses_python(assigned)
    write_shards(assigned, str(tmp_path / "shards"))
    written = collect_records(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter((row["doc_id"], row["text"]) for row in written) == Counter(rows)
    assert max(shard_bytes(written).values()) == 2_000_008
    assert_contiguous(written)


def test_empty_input_yields_complete_slot_map(spark, tmp_path):
    slot_map = SlotMap(spark, str(tmp_path), slots=12)
    assert (
        collect_records(
            slot_map.assign(table(spark, []), slot_map.rebalance(table(spark, []), 3))
        )
        == []
    )
    assert collect_by_key(slot_map.read().groupBy("shard").count()) == {
        0: 4,
        1: 4,
        2: 4,
    }


def test_sample_corpus_yields_balanced_shards(spark, data_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_records(data_dir, "documents")
    }
    result = jobs.shard_documents(spark, data_dir)
    metadata = collect_by_key(
        result.select("doc_id", "size", "text_crc32", "law", "grown_shard")
    )
    assert metadata == {
        doc_id: (len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    }
    totals = collect_by_key(result.groupBy("shard").sum("size"))
    assert totals == pytest.approx(
        dict.fromkeys(range(24), sum(totals.values()) / 24), rel=0.01
    )
    assert_contiguous(collect_records(result), "slot")


def test_shards_and_positions_are_reproducible_from_stored_slot_map(
    spark, data_dir, tmp_path
):
    actual = collect_by_key(
        jobs.shard_documents(spark, data_dir, map_dir=str(tmp_path)).select(
            "doc_id", "shard", "slot"
        )
    )
    slot_map = collect_by_key(SlotMap(spark, str(tmp_path)).read())
    hashed = collect_tuples(
        jobs.read_table(spark, data_dir, "documents").selectExpr(
            "xxhash64(doc_id)", "doc_id", "text"
        )
    )
    expected = {}
    shard_counts = Counter()
    slot_bytes = Counter()
    for slot, doc_id, text in sorted(
        (doc_hash % 8192, *rest) for doc_hash, *rest in hashed
    ):
        shard, _ = slot_map[slot]
        expected[doc_id] = shard, shard_counts[shard]
        shard_counts[shard] += 1
        slot_bytes[slot] += len((text or "").encode()) + 8
    assert (
        actual == expected
        and Counter({slot: size for slot, (_, size) in slot_map.items()}) == slot_bytes
    )
