"""Test the CLI end to end, from importing text files to writing a report."""

from __future__ import annotations

import json
import re

import pytest

from tests.helpers import read_csv_reports, make_hot_record, read_table_rows, write_tree
from twinledger import cli
from twinledger.jobs import JOBS


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(command.split())


def test_import_and_compare(run, spark, tiny, tmp_path):
    for subdir, time in (("baseline/XA", "0100"), ("outbound/Europe/XA", "0200")):
        (tmp_path / subdir).mkdir(parents=True)
        (tmp_path / subdir / "H").write_text(
            make_hot_record("BFH01", (33, time)) + "\r\n"
        )
    for row in read_table_rows(tiny, "layout_files"):
        (tmp_path / f"{row['layout_name']}.xml").write_text(
            row["xml_text"], encoding="utf-8"
        )
    spark.sql(
        f"""select 'H' as distributed_name, '{tmp_path}/outbound/Europe/XA/' as location, 'XA' as bsp_code,
                   'HOT' as output_group, 'COMPLETED' as status, 38 as file_size,
                   '2024-02-16 03:00:00' as create_date"""
    ).write.json(f"{tmp_path}/export/opr_report_log")
    source_config = {
        "source_format": "json",
        "options": {"path": f"{tmp_path}/export/{{table}}"},
    }
    (tmp_path / "systems.json").write_text(
        json.dumps({"old": source_config, "new": source_config})
    )

    data_arg = f"--data {tmp_path}/data"
    run(
        f"import-files {data_arg} --type hot --old-root {tmp_path}/baseline --new-root {tmp_path}/outbound"
    )
    run(f"import-layouts {data_arg} --folder {tmp_path}")
    run(
        f"import-tables {data_arg} --systems {tmp_path}/systems.json --tables opr_report_log"
    )
    run(
        f"compare-files {data_arg} --out {tmp_path}/out --type Hot --markets xa --days 2024-02-16"
        f" --outbound-root {tmp_path}/outbound --baseline-root {tmp_path}/baseline"
    )
    report = read_csv_reports(tmp_path / "out/reports/hot")["XA", "2024-02-16"]
    assert report[1:] == [["H", "", "", "BFH01-2", "BFH01", "TIME", "0100", "0200", ""]]


def test_screen_trees_decodes_with_given_charset(run, tiny, tmp_path, capsys):
    for root, value in (("old", "É"), ("new/Europe", "È")):
        write_tree(
            tmp_path / root,
            {"XA/H": make_hot_record("BFH01", (33, value)).encode("cp037")},
        )
    tree_args = f"--old-root {tmp_path}/old --new-root {tmp_path}/new --regions Europe --charset cp037"
    run(
        f"screen-trees --data {tiny} --out {tmp_path}/out --type hot {tree_args} --compare"
    )
    assert re.search(r"/Europe/XA/H.*TIME\| +É\| +È", capsys.readouterr().out)


def test_options_are_passed_to_job(run, messy, tmp_path, capsys):
    run(
        f"ticket-totals-reconcile --data {messy} --out {tmp_path} --keys curr_code --amounts cmfa"
    )
    assert "cmfa_diff" in capsys.readouterr().out


@pytest.mark.parametrize(
    "options",
    [
        "--type ret",
        "--type hot --days 16.02.2024",
        "--type hot --markets X/A",
        "--type csi --keep-all",
    ],
)
def test_rejects_invalid_options(options):
    with pytest.raises(SystemExit, match="2"):
        cli.main(f"compare-files --data in --out out {options}".split())


def test_every_job_has_a_subcommand():
    parser = cli.build_parser()
    for job_name in JOBS:
        args = parser.parse_args(
            [job_name.replace("_", "-"), "--data", "in", "--out", "out"]
        )
        assert callable(args.prepare(args))
