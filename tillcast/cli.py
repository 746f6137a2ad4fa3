"""Retail demand forecasting on Spark. Each command runs one job."""

import argparse
import logging
import shlex
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tillcast.jobs import (
    assortment,
    end_to_end,
    features,
    forecasting,
    ingest,
    labelling,
    promotion,
    training,
    updates,
)
from tillcast.language import stand_ins
from tillcast.language.backends import Client, LiveBackend
from tillcast.language.clients import ChatClient, CommandClient
from tillcast.models.explanations import explain_forecasts
from tillcast.models.registry import ModelRegistry, get_latest_run
from tillcast.models.reports import split_importance
from tillcast.models.settings import FULL_FIT, QUICK_FIT
from tillcast.operators.accuracy import compare_forecasts
from tillcast.operators.labels import TRIAL_ITEMS
from tillcast.operators.profiles import item_profile
from tillcast.operators.requests import get_series_history
from tillcast.operators.series import last_export_day
from tillcast.operators.splits import TEST_DAYS, VALIDATION_DAYS, compute_split_cutoffs
from tillcast.plans import catalog
from tillcast.plans.workspace import Workspace
from tillcast.session import build_session, local_table
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming import monitoring, prices, sales
from tillcast.streaming.requests import serve_requests

# Maps each table supported by the `follow` command to (streaming job, streaming inputs, static inputs).
STREAMING_TABLES = {
    "sales": (sales.follow_daily_sales, ["sales_feed"], ["calendar"]),
    "lags": (sales.follow_lag_features, ["sales_feed"], ["export", "calendar"]),
    "profiles": (sales.follow_item_profiles, ["sales_feed"], ["calendar"]),
    "store-totals": (sales.follow_store_totals, ["sales_feed"], ["calendar", "prices"]),
    "prices": (prices.follow_prices, ["price_lines"], ["prices"]),
    "reply-health": (monitoring.follow_reply_health, ["forecast_replies"], []),
    "forecast-errors": (
        monitoring.follow_forecast_errors,
        ["forecast_replies", "sales_feed"],
        ["calendar"],
    ),
}


class Commands:
    """CLI subcommand handlers that use the folders given in the options. ``main`` prints any returned DataFrame."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.spark = build_session()
        if "inputs" in options:
            self.inputs = Workspace(self.spark, options.inputs)
        if "warehouse" in options:
            self.warehouse = Warehouse(self.spark, options.warehouse)
            self.models = ModelRegistry(self.spark, self.warehouse.model_folder)

    def _backend(self, stub_client: Client, json_mode: bool = False) -> LiveBackend:
        if self.options.chat:
            return LiveBackend.of(
                ChatClient(*self.options.chat, json_mode),
                name=" ".join(self.options.chat),
            )
        if self.options.program:
            return LiveBackend.of(
                CommandClient(shlex.split(self.options.program)),
                name=self.options.program,
            )
        return LiveBackend.of(
            stub_client, name="stand-in", calls_per_task=stand_ins.CALLS_PER_TASK
        )

    def _serving(self) -> tuple:
        backend = self._backend(stand_ins.forecast_by_lags)
        return (
            self.warehouse.features.read(),
            self.inputs.calendar,
            self.models.load_newest(),
            backend,
        )

    def _launching(self) -> tuple:
        backend = self._backend(stand_ins.label_by_listing, json_mode=True)
        return (
            self.models.bundle(self.models.newest_entry()["name"]),
            backend,
            self.warehouse,
        )

    def ingest(self) -> None:
        """Convert the raw CSV exports to Parquet tables in the input folder."""
        ingest.ingest_csv(self.spark, self.options.raw, self.inputs.folder)

    def features(self) -> None:
        """Build the feature table."""
        features.build_feature_table(
            self.spark, self.inputs.folder, self.warehouse.features.folder
        )

    def label(self) -> None:
        """Assign an archetype to every unlabelled item using an LLM."""
        profiles_df = item_profile(self.inputs.export, self.inputs.prices)
        backend = self._backend(stand_ins.label_by_profile, json_mode=True)
        if self.options.saved_labels:
            labelling.seed_labels(
                self.warehouse.labels,
                self.spark.read.parquet(self.options.saved_labels),
            )
        labelling.label_items(
            profiles_df, backend, self.warehouse.labels, trial_items=self.options.trial
        )

    def train(self) -> DataFrame:
        """Train and register a forecaster, and show feature importance by split count."""
        features_df = self.warehouse.features.read()
        labels_df = self.warehouse.labels.read()
        holdout_days = self.options.validation_days, self.options.test_days
        settings = replace(
            self.options.settings, split_on_item=self.options.split_on_item
        )
        training.train_forecaster(
            features_df, labels_df, self.models.folder, *holdout_days, settings
        )
        return split_importance(get_latest_run(self.models.tree_runs())).orderBy(
            "rank_no"
        )

    def retrain(self) -> DataFrame:
        """Train a candidate model and promote it only if it beats the serving model on the test split."""
        features_df = self.warehouse.features.read()
        labels_df = self.warehouse.labels.read()
        return promotion.retrain_and_promote(
            features_df, labels_df, self.models.folder, self.options.settings
        )

    def explain(self) -> DataFrame:
        """Write multiplicative feature contributions for each forecast in the test split."""
        features_df = self.warehouse.features.read()
        forecaster = self.models.load_newest()
        cutoffs = compute_split_cutoffs(features_df)
        encoded_df = forecaster.encoder.transform(features_df)
        factors_df = explain_forecasts(
            forecaster.model,
            encoded_df.filter(cutoffs.is_train),
            encoded_df.filter(cutoffs.is_test),
        )
        return self.warehouse.table("explanations").replace(factors_df)

    def score(self) -> DataFrame:
        """Score every feature row with the latest model and write the predictions."""
        features_df = self.warehouse.features.read()
        forecaster = self.models.load_newest()
        encoded_df = compute_split_cutoffs(features_df).label(
            forecaster.encoder.transform(features_df)
        )
        return forecasting.score_panel(
            encoded_df, forecaster.model, f"{self.warehouse.folder}/scored_panel"
        )

    def forecast(self) -> DataFrame:
        """Write a recursive forecast for the 28 days after the last export day."""
        data = self.inputs
        output_path = f"{self.warehouse.folder}/forecast"
        forecaster = self.models.load_newest()
        origin = last_export_day(data.export)
        return forecasting.write_recursive_forecast(
            data.series, data.calendar, forecaster, origin, output_path
        )

    def launch(self) -> DataFrame:
        """Label the input folder's new listings and write their cold-start forecasts, without retraining."""
        listings_df = self.inputs.table("new_listings")
        labels_df = self.warehouse.labels.read()
        return assortment.forecast_new_listings(
            listings_df, labels_df, *self._launching()
        )

    def assortment(self) -> DataFrame:
        """Write a 28-day forecast for every series, including those the model cannot score."""
        return assortment.forecast_assortment(
            self.inputs, self.warehouse.labels.read(), *self._launching()
        )

    def predict(self) -> DataFrame:
        """Process the input folder's forecast requests as a batch."""
        requests_df = self.inputs.table("forecast_requests")
        return forecasting.predict_requests(
            requests_df, *self._serving(), self.warehouse.responses
        )

    def serve(self) -> DataFrame:
        """Process forecast requests as a stream as their files arrive in the input folder."""
        requests_df = self.inputs.stream("forecast_requests")
        return serve_requests(
            requests_df, *self._serving(), self.warehouse, self.options.interval
        ).wait()

    def follow(self) -> DataFrame:
        """Run a streaming job that updates a table as report, price or reply files arrive in the input folder."""
        job, stream_names, static_names = STREAMING_TABLES[self.options.table]
        sources = [
            *map(self.inputs.stream, stream_names),
            *(getattr(self.inputs, name) for name in static_names),
        ]
        return job(*sources, self.warehouse, self.options.interval).wait()

    def backtest(self) -> DataFrame:
        """Compare the baseline and LLM-adjusted forecasts over the last 28 rows of all or selected series."""
        series_keys = [
            {"item_id": item, "store_id": store} for item, store in self.options.series
        ]
        series_df = (
            local_table(self.spark, series_keys, "item_id string, store_id string")
            if series_keys
            else None
        )
        output_path = f"{self.warehouse.folder}/backtest"
        return compare_forecasts(
            forecasting.backtest(*self._serving(), output_path, series_df)
        )

    def report(self) -> DataFrame:
        """Write the dashboard table."""
        features_df = self.warehouse.features.read()
        output_path = f"{self.warehouse.folder}/report"
        return forecasting.write_forecast_report(
            features_df, self.models.load_newest(), output_path
        )

    def history(self) -> DataFrame:
        """Show one series' latest feature rows."""
        options = self.options
        history_df = get_series_history(
            self.warehouse.features.read(), options.item, options.store, options.until
        )
        return history_df.orderBy("row_no", ascending=False)

    def lookup(self) -> DataFrame:
        """Show one series' report and backtest."""
        series_key = (self.options.item, self.options.store)
        calls_path = f"{self.warehouse.folder}/lookup_calls"
        return forecasting.look_up_series(
            *series_key, *self._serving(), calls_path
        ).orderBy("date", ascending=False)

    def update(self) -> DataFrame:
        """Merge the input folder's reports and price lines, refresh the features and score the new days."""
        feed_df = self.inputs.table("sales_feed")
        price_lines_df = self.inputs.table("price_lines")
        return updates.daily_update(
            self.warehouse,
            self.inputs,
            feed_df,
            price_lines_df,
            self.models.load_newest(),
        )

    def chain(self) -> DataFrame:
        """Run the end-to-end pipeline, from raw CSV exports to forecasts for the test split."""
        backend = self._backend(stand_ins.label_by_profile, json_mode=True)
        folders = self.options.raw, self.warehouse.folder
        return end_to_end.run_forecast_pipeline(
            self.spark, *folders, backend, settings=self.options.settings
        )

    def query(self) -> DataFrame | None:
        """Run a predefined query on the input folder."""
        result_df = catalog.queries()[self.options.name](self.spark, self.inputs.folder)
        return (
            result_df.write.parquet(self.options.output)
            if self.options.output
            else result_df
        )


def _shared_options() -> dict[str, argparse.ArgumentParser]:
    folder_help = {
        "raw": "folder with the CSV exports",
        "inputs": "folder with the input tables",
        "warehouse": "folder for stored tables and models",
    }
    parsers = {
        name: argparse.ArgumentParser(add_help=False)
        for name in (*folder_help, "language", "fit", "trigger")
    }
    for name, help_text in folder_help.items():
        parsers[name].add_argument(f"--{name}", required=True, help=help_text)
    backend_group = parsers["language"].add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--chat", nargs=2, metavar=("URL", "MODEL"), help="a chat-completions endpoint"
    )
    backend_group.add_argument(
        "--program", help="a command that reads a prompt and prints the reply"
    )
    backend_group.add_argument(
        "--stand-in", action="store_true", help="rehearse with fixed rules"
    )
    quick_kwargs = {
        "dest": "settings",
        "action": "store_const",
        "const": QUICK_FIT,
        "default": FULL_FIT,
    }
    parsers["fit"].add_argument("--quick", help="fit a few small trees", **quick_kwargs)
    parsers["trigger"].add_argument(
        "--interval", help="keep running with this trigger, such as '1 minute'"
    )
    return parsers


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    parent_parsers = _shared_options()

    def add_command(name: str, *options: str) -> argparse.ArgumentParser:
        help_text = getattr(Commands, name).__doc__
        return subparsers.add_parser(
            name, help=help_text, parents=[parent_parsers[option] for option in options]
        )

    add_command("ingest", "raw", "inputs")
    add_command("features", "inputs", "warehouse")
    label_parser = add_command("label", "inputs", "warehouse", "language")
    label_parser.add_argument(
        "--trial",
        action="store_const",
        const=TRIAL_ITEMS,
        help=f"only {TRIAL_ITEMS} items",
    )
    label_parser.add_argument(
        "--saved-labels", help="Parquet table of labels to start from"
    )
    train_parser = add_command("train", "warehouse", "fit")
    train_parser.add_argument("--validation-days", type=int, default=VALIDATION_DAYS)
    train_parser.add_argument("--test-days", type=int, default=TEST_DAYS)
    train_parser.add_argument(
        "--split-on-item",
        action="store_true",
        help="make every item a category of its own",
    )
    add_command("retrain", "warehouse", "fit")
    add_command("explain", "warehouse")
    add_command("score", "warehouse")
    add_command("forecast", "inputs", "warehouse")
    add_command("launch", "inputs", "warehouse", "language")
    add_command("assortment", "inputs", "warehouse", "language")
    add_command("predict", "inputs", "warehouse", "language")
    add_command("serve", "inputs", "warehouse", "language", "trigger")
    add_command("follow", "inputs", "warehouse", "trigger").add_argument(
        "table", choices=STREAMING_TABLES
    )
    backtest_parser = add_command("backtest", "inputs", "warehouse", "language")
    backtest_parser.add_argument(
        "--series", nargs=2, action="append", default=[], metavar=("ITEM", "STORE")
    )
    add_command("report", "warehouse")
    history_parser = add_command("history", "warehouse")
    history_parser.add_argument("item")
    history_parser.add_argument("store")
    history_parser.add_argument("--until", type=date.fromisoformat)
    lookup_parser = add_command("lookup", "inputs", "warehouse", "language")
    lookup_parser.add_argument("item")
    lookup_parser.add_argument("store")
    add_command("update", "inputs", "warehouse")
    add_command("chain", "raw", "warehouse", "language", "fit")
    query_parser = add_command("query", "inputs")
    query_parser.add_argument("name", choices=sorted(catalog.queries()), metavar="NAME")
    query_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    result_df = getattr(Commands(options), options.command)()
    if result_df is not None:
        result_df.show(truncate=60)
