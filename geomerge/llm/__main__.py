"""Run one of the text jobs on a data folder, and write what it returns as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from geomerge.llm.jobs import JOBS
from geomerge.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    jobs = {job.__name__: job for job in JOBS}
    job_descriptions = "\n".join(
        f"  {name:26} {inspect.getdoc(job)}" for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "geomerge.llm",
        None,
        __doc__,
        f"jobs:\n{job_descriptions}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    jobs[args.job](build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
