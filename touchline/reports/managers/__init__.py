"""Reports on manager scores, rankings and transfers."""
