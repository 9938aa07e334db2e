"""DataFrame operators: each takes DataFrames and returns a lazy DataFrame.

None of them runs an action except where a docstring says it proves the size
of a side before broadcasting it.
"""
