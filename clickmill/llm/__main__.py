"""Run one corpus plan and write its result as Parquet: `python -m clickmill.llm PLAN CORPUS_FOLDER OUTPUT_FOLDER`."""

import argparse
from collections.abc import Sequence

from clickmill.llm import plans
from clickmill.runtime import build_session

PLANS = (
    plans.url_verdicts,
    plans.toxicity_scores,
    plans.near_duplicate_groups,
    plans.packed_pieces,
    plans.quality_verdicts,
    plans.temperature_mix,
    plans.token_counts,
    plans.repeated_passages,
    plans.nearest_vectors,
    plans.repeated_lines,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the plan given on the command line. If the output folder exists, the job fails without modifying it."""
    parser = argparse.ArgumentParser(
        prog="python -m clickmill.llm", description="Run a plan on a corpus folder."
    )
    subparsers = parser.add_subparsers(metavar="PLAN", required=True)
    for plan in PLANS:
        command = subparsers.add_parser(
            plan.__name__,
            help=plan.__doc__.replace("%", "%%"),
            description=plan.__doc__,
        )
        command.add_argument(
            "corpus", help="folder with documents.parquet and the other tables"
        )
        command.add_argument("output", help="new folder for the result")
        command.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(build_session(args.plan.__name__), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
