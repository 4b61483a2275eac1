"""A medallion (bronze, silver, gold) data lake for research-paper metadata, built on PySpark."""

from paperlake.lake import Lake
from paperlake.session import build_session

__all__ = ["Lake", "build_session"]
