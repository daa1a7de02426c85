"""End-to-end tests for the CLI jobs."""

from __future__ import annotations

import os
import re
import shlex
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.comparing import plain_rows
from tests.events import Producer, make_event
from tidetable import KeyedTable, TableSpec
from tidetable.cli import INCOMPLETE, main
from tidetable.functions.times import utc
from tidetable.sinks.csv_export import read_csv

ROW_SCHEMA_ARG = "--row-schema 'id bigint, name string'"

pytestmark = pytest.mark.usefixtures("spark")


def run(*commands: str) -> None:
    for command in commands:
        assert main(shlex.split(command)) == 0, command


def test_table_lifecycle_from_load_to_export(spark, small_dir, tmp_path, capsys):
    table_arg = f"--table {tmp_path}/staff"
    run(
        f"load {table_arg} --batch {small_dir}/staff_load.parquet --name cli.staff"
        " --order-by age --tiebreak seq",
        f"upsert {table_arg} --batch {small_dir}/staff_upserts.parquet"
        f" --deletes {small_dir}/staff_deletes.parquet",
        f"evolve {table_arg} --batch {small_dir}/staff_widened.parquet",
        f"restore {table_arg} --version 2",
        f"upkeep {table_arg} --compact --cluster-by age --rows-per-file 100 --clean",
        f"read {table_arg} --version 2 --csv {tmp_path}/export",
        "committed-on --name cli.staff --date 2025-03-03",
        f"commits {table_arg}",
    )
    schema = "id string, name string, age int, salary double"
    exported_df = read_csv(spark, f"{tmp_path}/export", schema)
    current_df = spark.table("cli.staff")
    assert "pincode" in current_df.columns and "|restore" in capsys.readouterr().out
    assert set(plain_rows(exported_df)) == set(
        plain_rows(current_df.select(*exported_df.columns))
    )


def test_commands_run_in_new_process_with_only_table_path(spark, tmp_path):
    table = KeyedTable.create(spark, str(tmp_path / "staff"), TableSpec(keys=("id",)))
    table.overwrite(
        spark.sql("VALUES (1, 'a', 30, 7), (2, 'b', 40, 7) AS (id, name, age, desk)")
    )
    table.upsert(
        spark.sql("SELECT 2 AS id, 'c' AS name, 40 AS age"), at=utc(2999, 1, 1)
    )
    commands = [
        f"alter --table {table.path} --rename name=label --widen age=bigint --drop desk",
        f"committed-on --table {table.path} --date 2999-01-01 --csv that-day",
        f"incremental --table {table.path} --begin 1 --csv since",
        f"diff --table {table.path} --begin 1 --csv differing",
        f"sql --tables staff={table.path} --parameters least=35 --csv processed"
        " --text 'SELECT label FROM staff WHERE age > :least'",
    ]
    arguments = [shlex.split(command) for command in commands]
    script = (
        f"from tidetable.cli import main; raise SystemExit(max(map(main, {arguments})))"
    )
    environment = os.environ | {"PYTHONPATH": str(Path(__file__).parent.parent)}
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
    )
    assert result.returncode == 0, result.stderr

    def read_exported_lines(name: str) -> list[str]:
        files = (tmp_path / name).glob("*.csv")
        return [line for file in files for line in file.read_text().splitlines()[1:]]

    assert read_exported_lines("that-day") == ["2,c,40,upsert,2,29990101000000000"]
    assert read_exported_lines("since") == ["2,2,false,c,40"]
    assert read_exported_lines("differing") == ["2,updated,b,40,c,40"]
    assert read_exported_lines("processed") == ["c"]
    assert (
        "renamed: name string -> label string\nwidened: age int -> age bigint"
        in result.stdout
    )
    assert "dropped: desk int" in result.stdout


def test_upkeep_reports_directories_pending_deletion(spark, tmp_path, capsys):
    table = KeyedTable.create(spark, str(tmp_path / "table"), TableSpec(keys=("id",)))
    table.overwrite(spark.range(5))
    table.overwrite(spark.range(3, 8))
    v1_dir, v2_dir = (table.files.path_of(base.folder) for base in table.state.bases)
    spark.range(4, 5).write.parquet(str(tmp_path / "erased"))
    for option, pending_dirs in (
        ("--expire-before 2", [v1_dir]),
        (f"--erase {tmp_path}/erased", [v1_dir, v2_dir]),
    ):
        assert main(shlex.split(f"upkeep --table {table.path} {option}")) == INCOMPLETE
        assert capsys.readouterr().out.split() == pending_dirs


def test_streaming_jobs_run_end_to_end(spark, tmp_path):
    Producer(spark, tmp_path).send(
        make_event(1, name="a"), make_event(2, name="b"), make_event(2, "delete", 1)
    )

    def build_stream_args(name: str) -> str:
        return f"--stream {tmp_path}/stream --checkpoint {tmp_path}/{name}-place --catch-up"

    source_args = f"--source public.person {ROW_SCHEMA_ARG}"
    run(
        f"preview --stream {tmp_path}/stream {ROW_SCHEMA_ARG}",
        f"stream-upsert {build_stream_args('upsert')} --table {tmp_path}/upserted {ROW_SCHEMA_ARG} --order-by name"
        " --partition-by name --merge on_write --name cli.upserted",
        f"replicate-database {build_stream_args('all')} --output {tmp_path}/all {ROW_SCHEMA_ARG} --include %"
        " --mode changes",
        f"stream-join {build_stream_args('join')} --table {tmp_path}/joined --source public.address"
        " --row-schema 'id bigint, owner bigint' --on owner"
        " --parent public.person --parent-schema 'id bigint, name string'",
        f"replicate {build_stream_args('replica')} --table {tmp_path}/replica {source_args} --mode changes",
        f"quarantine {build_stream_args('quarantine')} --output {tmp_path}/sorted {ROW_SCHEMA_ARG}",
        f"archive {build_stream_args('archive')} --output {tmp_path}/archive",
        f"rebuild --archive {tmp_path}/archive --table {tmp_path}/rebuilt {source_args}",
    )
    names = ("upserted", "replica", "rebuilt")
    tables = [KeyedTable(spark, f"{tmp_path}/{name}") for name in names]
    assert [table.read().count() for table in tables] == [2, 1, 1]


def test_crawled_and_ingested_tables_match_migrated_table(spark, small_dir, tmp_path):
    database_args = f"--database {small_dir} --split public.nation=n_nationkey"
    run(
        f"migrate {database_args} --output {tmp_path}/lake --include %ion --exclude region",
        f"extract-csv {database_args} --source public.nation --output {tmp_path}/raw/nation",
        f"crawl --files {tmp_path}/raw --catalog-database cli --output {tmp_path}/crawled",
        f"ingest-csv --files {tmp_path}/raw --columns n_nationkey=bigint --keys n_nationkey"
        f" --table {tmp_path}/ingested --quarantine {tmp_path}/rejected",
    )
    migrated = KeyedTable(spark, f"{tmp_path}/lake/public/nation")
    assert (
        KeyedTable(spark, f"{tmp_path}/ingested").read().count()
        == migrated.read().count()
    )
    crawled_df = spark.table("cli.nation").select(*migrated.schema.names)
    assert sorted(plain_rows(crawled_df)) == sorted(
        plain_rows(migrated.read().select(*migrated.schema.names))
    )


def test_builtin_queries_are_listed_and_run_by_name(small_dir, capsys):
    run("query", f"query --name table_preview --data {small_dir}")
    stdout = capsys.readouterr().out
    assert "table_preview: The first ten" in stdout and "|pincode|" in stdout


def test_readme_examples_run(small_dir, tmp_path):
    readme = (
        (Path(__file__).parent.parent / "README.md").read_text().replace("\\\n", "")
    )
    code = "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL))
    code = code.replace('build_session("staff")', "SparkSession.active()")
    exec(
        code,
        {"SparkSession": SparkSession, "data": small_dir, "lake": tmp_path / "python"},
    )
    for command in re.findall(r"^python -m tidetable (.*)", readme, re.MULTILINE):
        run(
            command.replace("$DATA", small_dir).replace(
                "$LAKE", str(tmp_path / "shell")
            )
        )


def test_failed_job_exits_with_status_1(tmp_path):
    assert main(["read", "--table", str(tmp_path)]) == 1
    assert (
        main(["committed-on", "--name", "no_such_table", "--date", "2025-03-03"]) == 1
    )
