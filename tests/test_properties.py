"""Property-based test that stored counts are independent of how changes are ordered and batched."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from keytally.operators.records import LOG_ORDER
from keytally.plans.tables.jobs import LATEST_VALUES, VALUE_COUNTS
from keytally.streaming.application import Application
from keytally.streaming.tables import ValueCounter
from tests.builders import collect_as_dict, numbered, record, make_topic_df

CHANGES = st.builds(
    record, st.sampled_from(["", "a", "b", "c"]), st.sampled_from([None, "", "x", "y"])
)
SHUFFLED_LOGS = (
    st.lists(CHANGES, min_size=9, max_size=15).map(numbered).flatmap(st.permutations)
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(log=SHUFFLED_LOGS, cut=st.integers(0, 9))
def test_value_counts_are_independent_of_arrival_order_and_batching(spark, log, cut):
    app = Application.fresh(spark, "property")
    counts_view = app.view(VALUE_COUNTS)
    counter = ValueCounter(app, LATEST_VALUES, VALUE_COUNTS, LOG_ORDER)
    counter.load(make_topic_df(spark, log[:cut]), "first")
    counter.load(make_topic_df(spark, log[cut:]), "second")

    expected = Counter({key: value for *_, key, value in sorted(log)}.values())
    assert collect_as_dict(counts_view.read()) == {
        value: expected[value] for *_, value in log if value is not None
    }
