"""Run a predefined corpus query: `python -m wattloom.llm NAME --data FOLDER`."""

import argparse
import inspect

from wattloom.llm import queries
from wattloom.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}

if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        "python -m wattloom.llm",
        epilog="\n".join(
            f"{name:25}{inspect.getdoc(function)}" for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="folder of the corpus's Parquet tables"
    )
    parser.add_argument(
        "--save",
        help="write the rows to this new Parquet table instead of showing some",
    )
    arguments = parser.parse_args()
    rows = QUERIES[arguments.name](build_session(), arguments.data)
    if arguments.save:
        rows.write.parquet(arguments.save)
    else:
        rows.show()
