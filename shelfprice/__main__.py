"""Run one named query over a table folder: ``python -m shelfprice QUERY FOLDER [--out PATH]``.

Without ``--out`` the first rows are shown; with it the whole result is written as Parquet.
``python -m shelfprice --list`` lists the query names.
"""

from __future__ import annotations

import argparse
import inspect

from shelfprice import queries
from shelfprice.session import local_session


def query_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
                  if f.__module__ == queries.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfprice", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(query_names()))
        return
    if args.query not in query_names() or not args.folder:
        parser.error("give a query name from --list and a table folder")
    spark = local_session()
    df = getattr(queries, args.query)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=60)


if __name__ == "__main__":
    main()
