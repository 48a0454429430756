"""Registry of built-in queries, keyed by name."""

import inspect

from trailmart.queries import (
    audits,
    dimensions,
    estimates,
    graphs,
    layers,
    maintenance,
    models,
    reports,
    streams,
    traffic,
    visits,
)

_WAREHOUSE = (layers, dimensions, reports, maintenance, streams)
_ANALYSES = (visits, audits, traffic, graphs, estimates, models)

QUERIES = {
    name: function
    for module in (*_WAREHOUSE, *_ANALYSES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
