"""Ready-made queries: functions of a session and the location of the tables.

Those that run a job keep its tables in a scratch folder and return what it stored. Beside a query
stands DuckDB SQL that states its result independently, wherever SQL can; the tests compare them.
"""
