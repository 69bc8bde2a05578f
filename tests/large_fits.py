"""Test helper that forces small tables through the large-table training path."""

import pytest
from pyspark.ml.classification import GBTClassifier

from ebbtide.model import boosting, cell_boosting


def force_cell_boosting(monkeypatch):
    """Use cell boosting for any table size, and fail the test if a row-level GBT fit runs."""
    monkeypatch.setattr(boosting, "MIN_ROWS_FOR_CELLS", 0)
    monkeypatch.setattr(cell_boosting, "MIN_ROWS_PER_TASK", 8_000)
    monkeypatch.setattr(cell_boosting, "ROUNDS_PER_STRETCH", 5)
    monkeypatch.setattr(cell_boosting, "TREES_PER_CACHING", 2)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("rows were fitted singly")
    )
