"""Structured Streaming jobs over the postings feed as it arrives.

Postings land as files in a folder, in arrival order; each job reads them with
the declared schema, keeps its running state in the checkpoint location, and
rewrites a small result table after every micro-batch. No watermark is set:
a row is never dropped as late, however long after its posting date it
arrives. Restarting from the same checkpoint resumes after the last finished
micro-batch, so nothing is counted twice.
"""
