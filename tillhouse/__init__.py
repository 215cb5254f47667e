"""Tillhouse: a Bronze, Silver and Gold lakehouse for retail invoice lines, on PySpark."""

__version__ = "0.1.0"
