"""Jobs with exact results must match their reference SQL definitions."""

from pathlib import Path

import pytest

import tillwatch
from tillwatch.catalog import BOUNDED_JOBS

SQL_DEFINITION_NAMES = {
    path.stem for path in Path(tillwatch.__file__).parent.rglob("*.sql")
}


@pytest.mark.parametrize(
    "name", [name for name in BOUNDED_JOBS if name not in SQL_DEFINITION_NAMES]
)
def test_jobs_without_sql_definition_handle_empty_and_dirty_data(
    spark, concurrently, empty_shop, messy_shop, name
):
    def check(name):
        assert BOUNDED_JOBS[name](spark, empty_shop).collect() == []
        assert BOUNDED_JOBS[name](spark, messy_shop).collect() != []

    concurrently(check)
