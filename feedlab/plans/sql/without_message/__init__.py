"""SQL statements of jobs whose result includes a free-text ``message`` column.

Each states every column of its job except ``message``, whose wording is
free, so the tests compare the remaining columns.
"""
