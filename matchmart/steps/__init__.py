"""Individual job steps exposed as queries, for tracing where a row was dropped, duplicated or parsed incorrectly.

They contain no logic of their own: each returns the output of a function that the jobs use.
"""
