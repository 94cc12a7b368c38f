import pyarrow.parquet as pq
import pytest

from stratavec import __main__ as command_line
from tests.support import make_edge_df, collect_by_key


def test_embeds_edge_table_then_saves_and_prints_vectors(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    make_edge_df(spark, [(1, 2), (2, 1)]).write.parquet(f"{tmp_path}/edges")
    command_line.main(
        [
            "--edges",
            f"{tmp_path}/edges",
            "--dim",
            "3",
            "--walk-length",
            "3",
            "--table",
            "from_shell",
        ]
    )
    captured = capsys.readouterr()
    lines = [line.split(" : ") for line in captured.out.splitlines()]
    printed_vectors = {
        int(vertex): [float(x) for x in text.split(",")] for vertex, text in lines
    }
    assert printed_vectors == collect_by_key(spark.table("from_shell")) and [
        len(vector) for vector in printed_vectors.values()
    ] == [3, 3]
    assert (
        collect_by_key(
            pq.read_table(captured.err.split("Saved in ")[1].strip(), partitioning=None)
        )
        == printed_vectors
    )


@pytest.mark.parametrize("flag", ["--num-vertices", "--regions", "--q"])
def test_invalid_arguments_exit_before_spark_starts(flag, capsys, monkeypatch):
    monkeypatch.delattr(command_line, "build_session")
    with pytest.raises(SystemExit):
        command_line.main([flag, "0"])
    assert "positive" in capsys.readouterr().err
