"""wardlake: a PySpark warehouse for hospital quality-reporting extracts.

Raw, all-text exports land through contract-driven cleaning and quality gates,
become a star schema (hospital, measure and period dimensions; reading,
domain-score and performance facts) and a wide per-hospital mart, and are then
queried for findings, peer comparisons, paging and audits.  Every step is a
DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
