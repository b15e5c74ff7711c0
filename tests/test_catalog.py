"""Tests for table validation, views and datasets."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from seatmeter.errors import JobFailed
from seatmeter.plans import catalog
from seatmeter.schema import CREDITS
from seatmeter.storage.warehouse import Table
from tests.samples import credit_rows, table


def test_validation_reports_all_missing_and_unreadable_tables(spark, warehouse):
    warehouse.replace(Table(CREDITS.table), credit_rows(spark, {}))
    for file_uri in warehouse.table(CREDITS.table).inputFiles():
        Path(urlparse(file_uri).path).write_text("made-up damage")
    with pytest.raises(
        JobFailed,
        match=r"activity_report \(not found.*credit_report \(.*FAILED_READ_FILE",
    ):
        catalog.validate_report_tables(warehouse)
