"""Building blocks for restartable streaming jobs.

All per-key state lives in Spark's state store, and rows are partially aggregated in each task before
the shuffle. Order-independent aggregates use plain streaming aggregation. Jobs that depend on order
or retract values look up per-key state with ``state.run_with_state``, and then apply the skew-aware
batch operators to the micro-batch.
"""
