"""Each query with reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from fleetrisk.plans import queries
from fleetrisk.plans import sql as reference
from oracle import compare


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference.names())
def test_query_matches_reference_sql(spark, data_root, name, scale):
    source = os.path.join(data_root, scale)
    df = getattr(queries, name)(spark, source)
    assert compare(df, reference.load(name), source) == []
