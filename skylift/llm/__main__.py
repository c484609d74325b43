"""CLI for corpus reports: ``python -m skylift.llm REPORT DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from skylift.llm.decontamination import benchmark_contamination
from skylift.llm.jaccard_join import jaccard_components
from skylift.llm.language import language_predictions
from skylift.llm.packing import packing_layout
from skylift.llm.pii import pii_findings
from skylift.llm.quality_classifier import quality_scores
from skylift.llm.quality_rules import quality_rule_verdicts
from skylift.llm.secret_scan import secret_findings
from skylift.llm.substring_dedup import repeated_substrings
from skylift.llm.toxicity import toxicity_scores
from skylift.session import build_session

REPORTS = (
    quality_rule_verdicts,
    quality_scores,
    language_predictions,
    toxicity_scores,
    jaccard_components,
    repeated_substrings,
    benchmark_contamination,
    secret_findings,
    pii_findings,
    packing_layout,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="skylift.llm", description="Reports on a text corpus."
    )
    commands = parser.add_subparsers(metavar="REPORT", required=True)
    for report in REPORTS:
        command = commands.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        command.add_argument("data_dir", help="folder with the input tables")
        command.add_argument("output_dir", help="new folder for the report")
        command.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
