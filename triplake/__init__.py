"""triplake: loading, layout and analysis of taxi and for-hire trip records on Spark.

Reports live in :mod:`triplake.plans`, loading and layout jobs in
:mod:`triplake.jobs`, continuous jobs in :mod:`triplake.streaming`; they are
built from the column expressions in :mod:`triplake.functions`, the
DataFrame operators in :mod:`triplake.operators`, and the readers and
writers in :mod:`triplake.sources` and :mod:`triplake.sinks`.
"""
