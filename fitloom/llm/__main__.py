"""Run one corpus job: ``python -m fitloom.llm JOB --source FOLDER --output FOLDER``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from fitloom.llm.jobs import CORPUS_JOBS
from fitloom.session import get_session
from fitloom.sources.folders import OutputFolder

RESULT = "result"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``), run the selected job and write its result."""
    jobs = {job.__name__: job for job in CORPUS_JOBS}
    jobs_help = "\n".join(f"  {name:25}{job.__doc__}" for name, job in jobs.items())
    parser = ArgumentParser(
        "fitloom.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--source", required=True, help="the folder of source tables")
    parser.add_argument("--output", required=True, help="the folder for the result")
    options = parser.parse_args(argv)

    spark, job = get_session(), jobs[options.job]
    folder = OutputFolder(spark, options.output)
    folder.claim(RESULT)
    job_kwargs = (
        {"output": folder} if "output" in inspect.signature(job).parameters else {}
    )
    folder.write(RESULT, job(spark, options.source, **job_kwargs))


if __name__ == "__main__":
    main()
