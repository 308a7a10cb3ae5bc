"""Command line: run one query over a dataset root and print its rows.

    python -m cellwatch QUERY ROOT [--rows N] [--master local[8]]

QUERY is the name of a function in :mod:`cellwatch.entrypoints`; ROOT holds
``samples_raw.parquet``, ``devices.parquet`` and ``samples_landing.parquet``.
"""

from __future__ import annotations

import argparse
import inspect

from cellwatch import entrypoints
from cellwatch.session import build_session


def available() -> list[str]:
    """Names of the runnable queries."""
    return sorted(
        name
        for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
        if fn.__module__ == entrypoints.__name__ and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cellwatch", description="Run a telemetry query over a dataset root.")
    parser.add_argument("query", choices=available())
    parser.add_argument("root")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    getattr(entrypoints, args.query)(spark, args.root).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
