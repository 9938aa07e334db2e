"""Jobs: each function takes the session and the folder holding the tables.

Jobs that only read return a lazy DataFrame. Jobs that refresh a layer write
new snapshots under the session's working folder (``spark.checkpoint.dir``)
and return a read of what they wrote.
"""
