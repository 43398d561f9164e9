"""Runnable jobs that read a table folder and return a result DataFrame."""
