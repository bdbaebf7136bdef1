"""Freight billing and analytics on Apache Spark.

The library turns hand-typed load tickets into a clean ledger, prices every
load against effective-dated lane rates, fuel surcharge and dispatch fees, and
builds earning statements and dashboard metrics from the priced loads. Every
operator is a plain function from DataFrames to DataFrames, so Catalyst plans
each job as a whole.
"""

from haulbill.config import BillingConfig

__all__ = ["BillingConfig"]
