"""Run a Holdfast job. Tables are read as Parquet, or as CSV with a header row if the path ends in .csv."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import (
    evaluation,
    exploration,
    families,
    ingestion,
    preparation,
    review,
    scoring,
    training,
)
from holdfast.plans.end_to_end import Run
from holdfast.presets import SHOP, SHOP_EXHAUSTIVE
from holdfast.queries import all_queries
from holdfast.session import build_session
from holdfast.settings import Settings
from holdfast.sources import files
from holdfast.sources.saved_models import load_model
from holdfast.sources.text_lines import read_numbered_lines
from holdfast.streaming.files import FileStream
from holdfast.streaming.monitoring import (
    SCORE_LOG_SCHEMA,
    daily_metrics_table,
    monitor_models,
)
from holdfast.streaming.scoring import (
    answer_stream,
    current_scores,
    transform_feature_stream,
    feed_schema,
    request_schema,
    upsert_scores,
)


@dataclass(frozen=True)
class Commands:
    """CLI subcommands, one per public method. Method parameters become positional arguments and flags."""

    spark: SparkSession
    settings: Settings
    files_per_batch: int | None = None
    interval: str | None = None

    def ingest(self, exports: str, output: str, strict: bool = False) -> None:
        """Load a directory of CSV exports with headers into a typed table, quarantining invalid lines."""
        ingestion.ingest(
            read_numbered_lines(self.spark, exports), output, self.settings, strict
        )

    def explore(self, customers: str, output: str) -> DataFrame:
        """Validate and profile a customer table."""
        report_df = exploration.explore(
            self._table(customers), output, self.settings
        ).orderBy("column_no")
        return report_df.select(
            "column_name", "data_type", "null_pct", "distinct_count", "outlier_count"
        )

    def clean(self, customers: str, output: str) -> None:
        """Impute missing values, filter and one-hot encode a table for exploration."""
        exploration.clean(self._table(customers), output, self.settings)

    def split(self, customers: str, output: str) -> None:
        """Write the features and labels of a stratified train/test split."""
        preparation.store_split(self._table(customers), output, self.settings)

    def preprocess(self, customers: str, output: str) -> None:
        """Split into train and test sets, then impute, clip, encode and scale both using training statistics."""
        preparation.preprocess(self._table(customers), output, self.settings)

    def features(self, train: str, test: str, output: str) -> None:
        """Build the engineered features for a train and a test table."""
        preparation.build_features(
            self._table(train), self._table(test), output, self.settings
        )

    def train(self, train: str, test: str, output: str) -> None:
        """Tune all model families, select features, retune, then test and save the best model."""
        training.train_and_test(
            self._table(train), self._table(test), output, self.settings
        )

    def tune_families(self, train: str, output: str) -> None:
        """Jointly tune preprocessing and each model family for F1, and save the best model per family."""
        families.tune_families(self._table(train), output, self.settings)

    def calibrate(self, train: str, test: str, output: str) -> None:
        """Fit and save a calibrated model, and review its errors at the business threshold."""
        review.calibrate_and_review(
            self._table(train), self._table(test), output, self.settings
        )

    def review(self, model: str, train: str, test: str, output: str) -> None:
        """Calibrate a saved model, and write its cross-validation scores, learning curve and explanations."""
        review.review_winner(
            model, self._table(train), self._table(test), output, self.settings
        )

    def evaluate(self, model: str, test: str, output: str) -> DataFrame:
        """Write the metrics, curves and explanations of a saved model."""
        return evaluation.evaluate(
            load_model(self.spark, model), self._table(test), output, self.settings
        )

    def score(self, model: str, customers: str, output: str) -> None:
        """Score a customer table with a saved model."""
        scoring.score_customers(
            self._table(customers),
            {model: load_model(self.spark, model)},
            output,
            self.settings,
        )

    def answer(self, model: str, requests: str, output: str) -> None:
        """Score a table of requests with a JSON payload column."""
        loaded_model = load_model(self.spark, model)
        scoring.score_requests(
            self._table(requests), loaded_model, output, self.settings
        )

    def answer_stream(
        self, model: str, requests: str, output: str, progress: str
    ) -> None:
        """Score the requests that have arrived in a directory since the last run."""
        stream = self._stream(requests, request_schema(self.settings), progress)
        answer_stream(self.spark, stream, model, output, self.settings)

    def feature_stream(
        self, recipe: str, feed: str, output: str, progress: str
    ) -> None:
        """Apply a saved feature pipeline to the customer rows that have arrived since the last run."""
        transform_feature_stream(
            self.spark,
            self._stream(feed, feed_schema(self.settings), progress),
            recipe,
            output,
        )

    def upsert_scores(self, model: str, feed: str, output: str, progress: str) -> None:
        """Score new customer rows and upsert the results into the current scores table."""
        stream = self._stream(feed, feed_schema(self.settings), progress)
        upsert_scores(self.spark, stream, model, output, self.settings)

    def monitor(self, log: str, output: str, progress: str) -> None:
        """Update each model's daily metrics with newly logged scores."""
        stream = self._stream(log, SCORE_LOG_SCHEMA, progress)
        monitor_models(self.spark, stream, output, self.settings.business_threshold)

    def compact(self, table: str, figures: bool = False) -> None:
        """Compact the versions of a current scores table (or daily metrics, with --figures) to keep reads fast."""
        (
            daily_metrics_table(table)
            if figures
            else current_scores(table, self.settings)
        ).compact(self.spark)

    def run(self, exports: str, output: str) -> DataFrame:
        """Run the pipeline from CSV ingestion to model evaluation, resuming after the last completed stage."""
        return Run(
            read_numbered_lines(self.spark, exports), output, self.settings
        ).complete()

    def query(self, name: str, data_dir: str, output: str) -> None:
        """Run a predefined query on a directory of shop tables and write the result."""
        queries = all_queries()
        if name not in queries:
            raise SystemExit(
                f"Unknown query {name!r}; choose from {', '.join(sorted(queries))}."
            )
        files.write_parquet(queries[name](self.spark, data_dir), f"{output}/{name}")

    def _table(self, path: str) -> DataFrame:
        return (files.read_csv if path.endswith(".csv") else files.read_parquet)(
            self.spark, path
        )

    def _stream(self, source: str, schema: str, checkpoint_dir: str) -> FileStream:
        return FileStream(
            source, schema, checkpoint_dir, self.files_per_batch, self.interval
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with the global options and a subcommand for each public method of ``Commands``."""
    parser = argparse.ArgumentParser(prog="holdfast", description=__doc__)
    parser.add_argument(
        "--config", help="JSON or YAML file whose fields override the settings"
    )
    parser.add_argument(
        "--exhaustive",
        action="store_true",
        help="search grids of some thousands of fits",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="for streams: the most files in one micro-batch",
    )
    parser.add_argument(
        "--interval",
        help="for streams: keep running, and look for new files this often",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="command", required=True
    )
    for name, method in vars(Commands).items():
        if inspect.isfunction(method) and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=method.__doc__, description=method.__doc__
            )
            subparser.set_defaults(method=method)
            for parameter in list(inspect.signature(method).parameters.values())[1:]:
                if parameter.annotation is bool:
                    subparser.add_argument(f"--{parameter.name}", action="store_true")
                else:
                    subparser.add_argument(parameter.name)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its summary, if it returns one."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    settings = SHOP_EXHAUSTIVE if args.pop("exhaustive") else SHOP
    if config_path := args.pop("config"):
        settings = settings.overridden_by(config_path)
    spark = SparkSession.getActiveSession() or build_session(args["master"])
    commands = Commands(
        spark, settings, args.pop("files_per_batch"), args.pop("interval")
    )
    method, _ = args.pop("method"), args.pop("master")
    summary_df = method(commands, **args)
    if summary_df is not None:
        summary_df.show(1000, truncate=False)
