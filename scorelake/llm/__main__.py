"""Run one job of ``scorelake.llm.queries`` on a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorelake.llm import queries


def _weights(text: str) -> dict[str | None, int]:
    pairs = (entry.rpartition("=") for entry in text.split(","))
    return {
        None if source == "*" else source: int(weight) for source, _, weight in pairs
    }


# argparse settings for each job parameter type.
_ARGPARSE_KWARGS_BY_TYPE = {
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    DataFrame | str | None: {"metavar": "FOLDER"},
    Mapping[str | None, int] | None: {"type": _weights, "metavar": "SOURCE=N,...,*=N"},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "python -m scorelake.llm", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        parameters = list(inspect.signature(job).parameters.values())
        if [parameter.name for parameter in parameters[:2]] != [
            "spark",
            "input_dir",
        ] or job is queries.read_documents:
            continue
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input-dir", required=True, help="folder that holds documents.parquet"
        )
        subparser.add_argument(
            "--save", required=True, metavar="FOLDER", help="new folder for the result"
        )
        for parameter in parameters[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )
        subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    job(
        SparkSession.builder.appName(f"scorelake {job.__name__}").getOrCreate(),
        **options,
    ).write.parquet(output_dir)


if __name__ == "__main__":
    main()
