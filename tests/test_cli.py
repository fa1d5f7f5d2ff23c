"""End-to-end CLI tests, from synthetic statuses to the heat map."""

import json

import pytest

from tests import plain
from tests.support import SITE_A, make_search_log, rows
from wordatlas.cli import build_parser, main
from wordatlas.sources.tables import SCHEMAS

MINUTE = "2024-01-01-09-05"


def write_status_file(base_dir, status_id: int, text: str) -> None:
    status = {
        "status_id": status_id,
        "author": {"id_str": "1"},
        "created_at": "2024-01-01T09:05:30",
        "lang": "en-us",
        "text": text,
    }
    (base_dir / "statuses").mkdir(exist_ok=True)
    (base_dir / f"statuses/{status_id}.json").write_text(json.dumps(status))


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands ``@`` to ``tmp_path``."""
    spark.createDataFrame([(1, *SITE_A)], SCHEMAS["sites"]).write.parquet(
        f"{tmp_path}/sites"
    )
    write_status_file(tmp_path, 1, '#rain, "rain"')
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_pipeline_builds_heat_map_from_statuses(spark, tmp_path, run, capsys):
    run(
        "publish --statuses @statuses --sites @sites --sink @wire --checkpoint @state --drain"
    )
    run(
        "ingest --source @wire --index @index --sketch --eps 0.01 --precision 7 --drain"
    )
    run(f"locate --index @index --minute {MINUTE} --word Raining")
    assert "|u10j72z|" in capsys.readouterr().out

    run(
        f"export-points --index @index --minute {MINUTE} --word Raining --output @points"
    )
    run(
        "heat-map --points @points --zoom 9 --max-zoom 10 --max-weight 4 --output @grid"
    )
    grid = spark.read.parquet(f"{tmp_path}/grid")
    assert rows(grid.select("points", "weight", "intensity")) == [(2, 1, 0.25)]

    with pytest.raises(SystemExit):
        run(f"timeline --index @index --start soon --end {MINUTE} --word rain")
    assert "'soon' is not a real UTC minute" in capsys.readouterr().err


def test_exact_index_serving_and_maintenance(spark, tmp_path, run, capsys):
    def capture(command: str) -> str:
        run(command)
        return capsys.readouterr().out

    lines = [
        plain.make_message("2024-01-01 09:05:00", SITE_A, "rain", id=uid)
        for uid in ("1", "2")
    ]
    (tmp_path / "wire").mkdir()
    (tmp_path / "wire/0.txt").write_text("\n".join(lines))
    run("ingest --source @wire --index @index --drain")
    assert "1 new" in capture(
        "retract --messages @wire --format text --index @index --author 2"
    )
    response = json.loads(
        capture(f"respond --index @index --start {MINUTE} --end {MINUTE} --word Rain")
    )
    assert (response["labels"], response["counts"]) == ([MINUTE], [1])
    assert response["total"] == response["summary"]["count"] == 1
    assert "|rain|" in capture("read --store @index")

    run(f"export-points --index @index --minute {MINUTE} --word rain --output @points")
    run(
        "draw --points @points --image @heat.png --width 90 --height 60 --ramp 1:ff0000"
    )
    assert (tmp_path / "heat.png").read_bytes().startswith(b"\x89PNG")

    run("roll-up --index @index --output @sums")
    assert "2024-01-01" in capture(
        "expire --index @index --roll-ups @sums --before 2024-01-02"
    )
    log = make_search_log(spark, ("2024-01-01-09-00", "2024-01-01-09-59", "rain"))
    log.selectExpr("*", "'u10' AS geohash").write.parquet(f"{tmp_path}/log")
    assert "|p5_hour|1 " in capture(
        "answer-areas --index @index --roll-ups @sums --requests @log"
    )


def test_pipeline_rerun_ingests_only_new_statuses(spark, tmp_path, run):
    make_search_log(spark, (MINUTE, MINUTE, "rain")).write.parquet(f"{tmp_path}/log")
    command = "run-all --statuses @statuses --sites @sites --requests @log --work @work --output @"
    run(command + "first")
    write_status_file(tmp_path, 2, "#rain")
    run(command + "second")
    assert [
        spark.read.parquet(f"{tmp_path}/{n}").first().n for n in ("first", "second")
    ] == [2, 3]


def test_runs_predefined_query_by_name(run, data_dir, capsys):
    run(f"query validate_cells --tables {data_dir}/sf0.001")
    assert "bad_character" in capsys.readouterr().out


def test_streams_use_default_trigger_interval_unless_drain_is_set():
    def parse_interval(command: str) -> str | None:
        return build_parser().parse_args(command.split()).every

    assert parse_interval("ingest --source a --index b") == "5 seconds"
    assert (
        parse_interval("publish --statuses a --sites b --sink c --checkpoint d")
        == "10 seconds"
    )
    assert parse_interval("watch cells --source a --output b --drain") is None
