"""Alcohol and crime study: the city-year panel, statistical analysis and end-to-end pipeline."""
