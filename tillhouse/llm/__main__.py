"""Run one training-data job over a corpus folder and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillhouse.llm.queries import JOBS
from tillhouse.session import build_session, configure_shuffle_partitions
from tillhouse.storage.files import Folder


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--source", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    parser.add_argument(
        "--warehouse", help="folder for the token cache or the shard map"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    configure_shuffle_partitions(spark, Folder(spark, args.source).size())
    options = {"warehouse": args.warehouse} if args.warehouse else {}
    JOBS[args.job](spark, args.source, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
