"""Named queries over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

A plan composes sources, operators and jobs with their default settings. Plans that write output do so in a
:class:`wirefold.workspace.Workspace` and return the data read back from it. By default each call gets a new
workspace; when rerun with the same ``work_dir``, a plan resumes from its checkpoints without writing duplicates.

In all plans, timestamps are UTC and addresses are compared as strings. Rows are not deduplicated unless stated.

A ``<QUERY>_SQL`` constant next to a query holds the equivalent DuckDB SQL; the tests compare their results.
"""

from datetime import UTC, datetime

# A data directory is a snapshot, so lookback windows end at this timestamp unless ``now`` is overridden.
SNAPSHOT_TIME = datetime(2024, 1, 31, 12, 30, tzinfo=UTC)
