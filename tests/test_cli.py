"""Test running jobs by name from the command line."""

import subprocess
import sys
from pathlib import Path

import reelkin
from reelkin import cli
from reelkin.sources.output import Output
from tests.datasets import WORKED_EXAMPLE, as_line, make_ratings
from tests.support import rows


def test_every_job_is_listed_in_help_and_has_a_docstring():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_job_reads_text_files_and_writes_to_output_dir(spark, tmp_path):
    (tmp_path / "ratings.dat").write_text(
        "\n".join(map(as_line, make_ratings(WORKED_EXAMPLE)))
    )
    subprocess.run(
        [
            sys.executable,
            "-m",
            "reelkin",
            "distinct_counts",
            tmp_path,
            tmp_path / "out",
        ],
        cwd=Path(reelkin.__file__).parents[1],
        check=True,
        timeout=300,
    )
    assert rows(Output(spark, tmp_path / "out").read("distinct_counts")) == [(7, 8)]
