"""Analyses of players, teams, managers, mini-leagues and ownership."""
