"""Fixtures for the corpus operators."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from daybook.sources.scratch import ScratchDir
from tests.llm.support import get_physical_plan


class MaterializedStep(NamedTuple):
    """The physical plan and per-task row counts of an intermediate result."""

    plan: str
    rows_per_task: list[int]


@pytest.fixture
def stored_steps(monkeypatch) -> list[MaterializedStep]:
    """Record the intermediate results that operators materialize during the test, in order."""
    steps, original_store = [], ScratchDir.store

    def store_and_record(scratch, df):
        materialized_df = original_store(scratch, df)
        row_counts = [
            pq.read_metadata(file).num_rows for file in materialized_df.inputFiles()
        ]
        steps.append(MaterializedStep(get_physical_plan(df), row_counts))
        return materialized_df

    monkeypatch.setattr(ScratchDir, "store", store_and_record)
    return steps
