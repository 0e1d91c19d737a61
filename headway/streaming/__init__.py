"""Structured Streaming versions of the live flows.

Landed responses (and registered feeds) are read as file streams with
declared schemas, in landing order.  Each flow keeps its memory in the state
store (``applyInPandasWithState``) or in tables written per micro-batch
under the batch id, so results do not depend on micro-batch boundaries and
a restart from the checkpoint neither repeats nor loses output.
"""
