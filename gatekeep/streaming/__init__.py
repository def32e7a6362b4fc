"""Structured Streaming jobs that keep reports current as files arrive.

Every job runs ``foreachBatch`` over a file stream.  Its state lives in
tables under a root folder, written once per micro-batch into a folder named
by the batch id; a replayed batch rewrites the same folder from the same
inputs, so output is never appended twice, and Spark's checkpoint makes a
restarted query resume where it stopped.
"""
