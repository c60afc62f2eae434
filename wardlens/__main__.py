"""Run one job from the command line: ``python -m wardlens JOB DATA_DIR [options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from types import ModuleType

from wardlens.catalog import JOB_MODULES, discover_jobs
from wardlens.operators.cohorts import Cohort
from wardlens.plans.filtered import PANEL_KEYS
from wardlens.plans.training import SEARCHES
from wardlens.session import build_session
from wardlens.sources.formats import FORMAT_OPTIONS
from wardlens.sources.releases import publish

# Job parameters exposed as CLI options. Each job gets only the options that appear in its signature.
OPTIONS = {
    "source": {
        "help": "Parquet table to read in place of the raw registry, such as the cleaned one"
    },
    "cohort": {
        "type": lambda text: Cohort(**json.loads(text)),
        "help": 'filter as JSON, such as {"allowed": {"gender": ["female"]}, "ranges": {"age": [65, null]}}',
    },
    "panel": {"choices": list(PANEL_KEYS), "help": "the one panel to answer"},
    "store": {"help": "output folder of the merge jobs"},
    "date_format": {"help": "datetime pattern of the times that are not in ISO form"},
    "features_dir": {"help": "output folder of select_features"},
    "model_dir": {
        "help": "output folder of a training job, to use in place of the deployed model"
    },
    "fmt": {"choices": sorted(FORMAT_OPTIONS), "help": "format of the written tables"},
    "search": {
        "choices": sorted(SEARCHES),
        "help": "which candidate settings to tune over",
    },
    "max_bins": {
        "type": int,
        "help": "most bins into which trees cut a feature; up to so many levels stay apart",
    },
    "recall": {
        "type": float,
        "help": "share of SMOTE's neighbours that must be true nearest ones; 1 for all",
    },
    "files_per_batch": {"type": int, "help": "most files that one micro-batch reads"},
    "every": {
        "help": "keep running, and look for new files at this interval, such as '1 minute'"
    },
}


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardlens", description="Run one job over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="folder that holds the input tables")
        command.add_argument(
            "--out-dir",
            help="folder in which to publish the results; without it they are only shown",
        )
        for option in inspect.signature(job).parameters:
            if option in OPTIONS:
                command.add_argument(
                    f"--{option.replace('_', '-')}",
                    default=argparse.SUPPRESS,
                    **OPTIONS[option],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the named job, publish its tables if an output directory is given, and show the first result rows."""
    options = vars(_build_parser(modules).parse_args(argv))
    job_name = options.pop("job")
    out_dir = options.pop("out_dir")
    if "search" in options:
        options["search"] = SEARCHES[options["search"]]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    job = discover_jobs(modules)[job_name]
    spark = build_session()
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, out_dir=out_dir, **options)
    else:
        result = job(spark, **options)
        if out_dir:
            with publish(spark, out_dir) as release:
                result = release.write(job_name, result)
    result.show()


if __name__ == "__main__":
    main()
