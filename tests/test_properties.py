"""Properties over generated tables: answers do not depend on row order or partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jobscope.operators import kpis
from jobscope.operators.clean import clean
from jobscope.operators.features import add_features
from tests.compare import normalized

SCHEMA = "agency string, job_category string, business_title string, salary_range_from double, salary_range_to double"

# Generated rows: few distinct values, so ties, repeats and hot groups are common.
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", " A", "B", "C"]),
        st.sampled_from(["IT", "Legal, Housing", None, " "]),
        st.sampled_from(["Clerk", "Analyst", None]),
        st.one_of(st.none(), st.sampled_from([0.0, -5.0, 40000.0, 90000.0, float("nan")])),
        st.one_of(st.none(), st.sampled_from([0.0, 50000.0, 90000.0, 150000.0])),
    ),
    min_size=0,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_reports_ignore_partitioning(spark, rows):
    base = spark.createDataFrame(rows, SCHEMA)
    processed = add_features(clean(base))
    expected_rows = processed.count()
    answers = []
    for parts in (1, 4):
        df = add_features(clean(base.repartition(parts)))
        by_category = kpis.salary_distribution(df)
        assert sum(r.job_count for r in by_category.collect()) == expected_rows
        best = kpis.top_posting_per_group(df, "agency").collect()
        assert len(best) == len({r.agency for r in df.select("agency").collect()})
        answers.append((normalized(by_category.collect()), [tuple(r) for r in best], [tuple(r) for r in kpis.top_categories(df).collect()]))
    assert answers[0] == answers[1]


# Generated text mixes the characters that break naive CSV handling; it is made up for the test.
awkward_text = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\n\r\t é;') + ["\\"]), max_size=12),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 10**6), awkward_text, awkward_text, st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False))), max_size=15))
def test_csv_round_trip_is_exact(spark, rows):
    import math
    import os
    import tempfile

    from jobscope.sources.files import read_csv, write_csv

    schema = "id bigint, a string, b string, x double"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-prop-"), "out")
    write_csv(df, path)
    back = [tuple(r) for r in read_csv(spark, path, df.schema).collect()]

    def key(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else repr(v) for v in r)

    assert sorted(map(key, back)) == sorted(map(key, rows))
