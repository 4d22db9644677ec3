"""Run a corpus query against a data directory: ``python -m caskwork.llm quality_report data/ out/quality``."""

import argparse

from caskwork.llm.queries import QUERIES
from caskwork.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m caskwork.llm", description="Write a corpus query as Parquet."
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet or embeddings.parquet"
    )
    parser.add_argument("output", help="folder to create; it must not exist")
    args = parser.parse_args()
    QUERIES[args.name](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
