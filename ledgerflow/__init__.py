"""Spark-native pipeline for periodically published accounting statements.

Quarterly archives and semicolon-delimited files become three table layers:
bronze (raw text plus lineage), silver (typed, one row per business key,
quality-gated) and gold (revenue, expense, result and margin per operator and
quarter). Every stage is a DataFrame transformation, so the same code runs on a
laptop and on a cluster.
"""

from ledgerflow import ledger
from ledgerflow.errors import QualityGateError, AcquisitionError

__all__ = ["ledger", "QualityGateError", "AcquisitionError"]
