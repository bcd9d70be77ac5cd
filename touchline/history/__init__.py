"""Change history from superseded responses: corrections, team changes and postponements."""
