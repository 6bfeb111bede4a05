"""logframe: Spark-native building blocks for advertising and recommendation logs.

The package is organised by the kind of thing a function returns:

* ``functions``  -- ``Column -> Column`` expressions (tags, feature ids, times, text).
* ``operators``  -- ``DataFrame -> DataFrame`` steps (filters, joins, aggregates,
  windows, ordering, reshaping, calendars).
* ``sources``    -- readers, writers and the shared work folder.
* ``plans``      -- the log jobs: each reads named tables from a folder and returns
  the job's result as a lazy DataFrame.
* ``streaming``  -- the continuous forms of the log jobs.

``logframe.session.local_session`` starts a local session configured the way
the jobs expect, and ``python -m logframe`` lists and runs the jobs.

Everything is built from Spark's own expressions so that Catalyst can push
filters into scans, prune nested columns and keep scans, filters and
aggregates inside whole-stage code generation; Python runs only in two
Arrow batch steps of the distributed lag and row numbering.
"""

__version__ = "0.1.0"
