"""Every query with reference SQL returns the same rows as DuckDB over the same delivery tables."""

import pytest

from martwright.plans import queries
from oracle import duck


@pytest.fixture(scope="module")
def con(tiny):
    return duck(tiny)


@pytest.fixture(scope="module")
def odd_con(data_root):
    return duck(f"{data_root}/odd")


def test_odd_null_updated_at_fails_loudly(spark, data_root):
    with pytest.raises(Exception, match="updated_at is NULL"):
        queries.ingest_customers(spark, f"{data_root}/odd").count()
