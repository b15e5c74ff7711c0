"""Every analysis and job, ready to run on a snapshot of the input tables.

Each query is a function of a session and the snapshot's folder that returns a DataFrame. A job gets a new
warehouse in the cluster's shared folder, and its result is read back from what it stored there.

Beside most queries stands a ``..._SQL`` constant. It states the same result in DuckDB's SQL, as plainly as
possible and with no thought for scale, and the tests hold the query to it.
"""
