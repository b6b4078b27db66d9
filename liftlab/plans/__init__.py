"""Job definitions: functions that take a SparkSession and ``data``, read the feed tables and return a DataFrame.

``data`` is a folder, a catalog name or a JDBC URL; see :mod:`liftlab.sources.feed`.

Dates, groups and other options are keyword arguments that default to the feed's standard values. Jobs that write
tables take an ``output`` folder, which defaults to a new folder in the shared scratch space. Each module has a
``*_sql.py`` counterpart with reference implementations in plain DuckDB SQL, which the tests compare results against.
"""
