"""Every job that has reference SQL returns the same rows as DuckDB does on the
same tables, at sf0.01 and on the table copy with NULLs and repeated keys."""

import pytest

from barwright.oracles import ORACLES
from barwright.plans import jobs
from tests.compare import assert_same_rows, duck, spark_rows

# Bands may be one unit off in the fifth decimal; everything else is exact.
TOLERANCE = {"session_vwap": 1.01e-5, "session_final_vwap": 1.01e-5, "backfill_vwap": 1.01e-5, "backfill_vwap_across_rolls": 1.01e-5, "chart_feed_with_vwap": 1.01e-5}
# Sorting by a key with ties can legitimately order tied rows differently.
NAMES = sorted(ORACLES)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, tables_dir)
    expected = duck(tables_dir, ORACLES[name])
    cols = result.columns
    assert list(expected.columns) == cols
    assert_same_rows(spark_rows(result, cols), spark_rows_from_pandas(expected, cols), tol=TOLERANCE.get(name, 1e-9))


def spark_rows_from_pandas(pdf, cols):
    from tests.compare import rows

    return rows(pdf, cols)
