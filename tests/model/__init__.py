"""Brute-force reference implementations of every query in pure Python, sharing no code with the library."""

from tests.model.analyses import AnalysesModel as Model

__all__ = ["Model"]
