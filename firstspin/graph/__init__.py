"""Graphs of artists and of releases, connected by shared tracks."""
