from datetime import date

from tests.builders import make_match
from tests.support import values
from touchline import cli


def test_stage_command_accepts_warehouse_dir():
    assert (
        cli.build_parser().parse_args(["run_forecast", "stored"]).warehouse_dir
        == "stored"
    )


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())
