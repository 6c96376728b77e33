"""All ready-made queries and streams by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockweave.streaming import lines, stock

_PACKAGES = (
    "ingest",
    "models",
    "sales",
    "inventory",
    "allocation",
    "quality",
    "learning",
    "plans",
)
_PARSERS_BY_TYPE = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
}


@dataclass(frozen=True)
class Stream:
    """How a stream is started, the input table whose files it reads and the live tables it looks things up in."""

    start: Callable[..., StreamingQuery]
    reads: str = "stg_orders"
    lookups: tuple[str, ...] = ()


STREAMS = {
    "order-lines": Stream(lines.append_lines),
    "distinct-lines": Stream(lines.append_first_copies),
    "order-totals": Stream(lines.keep_order_totals),
    "current-stock": Stream(stock.keep_current_stock, reads="stg_inventory_snapshots"),
    "sellout-alerts": Stream(
        stock.raise_sellout_alerts, lookups=("closing_inv_snapshot",)
    ),
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's ``queries`` module. Each takes a session and a folder of tables."""
    modules = [import_module(f"stockweave.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_query_arguments(
    query: Callable[..., DataFrame], settings: Iterable[str]
) -> dict[str, object]:
    """Optional arguments of ``query`` from texts such as ``report_date=2026-04-10``, typed like their defaults."""
    parameters = inspect.signature(query).parameters.values()
    defaults = {
        each.name: each.default for each in parameters if each.default is not each.empty
    }
    arguments = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} has no parameter {name}; it takes {', '.join(defaults) or 'none'}"
            )
        arguments[name] = _PARSERS_BY_TYPE.get(type(defaults[name]), str)(text)
    return arguments
