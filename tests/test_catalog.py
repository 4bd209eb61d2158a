"""Check that the catalog lists every report, so each is exposed in the CLI and tested."""

from __future__ import annotations

import inspect
import pkgutil
from importlib import import_module

import pytest

from stormledger.catalog import get_read_only_queries


@pytest.mark.parametrize(
    "package_name", ["stormledger.reports", "stormledger.learning"]
)
def test_all_reports_are_registered(package_name):
    package = import_module(package_name)
    report_names = {
        name
        for module in pkgutil.iter_modules(package.__path__, f"{package_name}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
    assert report_names and report_names <= get_read_only_queries().keys()
