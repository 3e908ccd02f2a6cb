"""The jobs, one package per data set.

In each package, ``queries`` runs the jobs on a folder of stored tables, and ``sql`` states the
same results in plain DuckDB SQL for the tests to compare with.
"""
