"""The command line: one command for each named query, batch job and streaming job.

Batch command options are derived from the function's parameters. ``@FILE`` reads additional arguments from a file,
one per line, which keeps credentials out of the process list.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorelake import plans
from scorelake.sources.files import FILES_PER_BATCH, read_arrivals, stream_file_paths
from scorelake.sources.lake import Lake
from scorelake.streaming.averages import start_team_averages
from scorelake.streaming.crawl import start_backfill_progress, start_request_rate
from scorelake.streaming.ingest import start_file_load, start_page_ingest
from scorelake.streaming.scoring import start_slate_scoring

# Maps each streaming command to its start function and source table.
STREAMS = {
    "stream_ingest_pages": (start_page_ingest, "box_fetches"),
    "stream_load_game_files": (start_file_load, "game_csv_files"),
    "stream_score_slate": (start_slate_scoring, "slate_games"),
    "stream_team_averages": (start_team_averages, "team_games"),
    "stream_backfill_progress": (start_backfill_progress, "box_fetches"),
    "stream_request_rate": (start_request_rate, "box_fetches"),
}
# Streaming state grows with key cardinality, so keep it on executor disk (RocksDB) unless the session overrides this.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _KeyValues(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(
            namespace, self.dest, dict(value.partition("=")[::2] for value in values)
        )


# argparse settings for each parameter type. Parameters of other types can only be set from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str]
    | None: {"nargs": "+", "action": _KeyValues, "metavar": "KEY=VALUE"},
}


def get_batch_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``scorelake.plans`` that take ``(spark, input_dir)``, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "scorelake", description=__doc__.splitlines()[0], fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, function: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input-dir", required=True, help="folder of the input tables"
        )
        return subparser

    for name, function in get_batch_commands().items():
        subparser = add_command(name, function)
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            if (
                kwargs := _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
            ) is not None:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **kwargs,
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )

    for name, (start_query, table) in STREAMS.items():
        subparser = add_command(name, start_query)
        subparser.add_argument(
            "--output-dir",
            required=True,
            help="folder of the job's tables and progress",
        )
        subparser.add_argument(
            "--arrivals",
            required=True,
            help=f"folder in which Parquet files of {table} arrive",
        )
        subparser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
        subparser.add_argument(
            "--every",
            help="keep running, with a batch at this interval, such as '1 minute'",
        )
        if table == "game_csv_files":
            subparser.add_argument(
                "--loose-files",
                action="store_true",
                help="CSV files of any size arrive instead",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scorelake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"scorelake {name}").getOrCreate()
    for key, value in _DEFAULT_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    (_run_stream if name in STREAMS else _run_batch)(spark, name, **options)


def _run_batch(spark: SparkSession, name: str, save: str | None, **parameters) -> None:
    result_df = get_batch_commands()[name](spark, **parameters)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(truncate=120)


def _run_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str,
    arrivals: str,
    files_per_batch: int,
    every: str | None,
    loose_files: bool = False,
) -> None:
    start_query, table = STREAMS[name]
    if loose_files:
        stream_df = stream_file_paths(spark, arrivals, files_per_batch)
    else:
        stream_df = read_arrivals(spark, arrivals, table, files_per_batch)
    start_query(stream_df, Lake(spark, input_dir, output_dir), every).awaitTermination()
