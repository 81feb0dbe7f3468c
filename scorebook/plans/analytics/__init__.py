"""Analyses that go beyond the four reports: salaries, standings, pitching, honours and networks."""
