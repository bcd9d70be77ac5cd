"""Named views of every intermediate step in the gameweek summary pipeline.

Use them to trace an incorrect summary row to the step that introduced the error. They are built
from the same operators as the summary job.
"""
