"""claimrisk: Spark jobs that rank health-insurance claim lines by their risk of a payment error.

The package labels historic claim lines, enriches them from five code maps, fits
weight-of-evidence statistics per line of business (LOB), trains a soft-voting MLlib
ensemble per LOB and scores the daily feed into risk categories. Every step is a
DataFrame-to-DataFrame function so one code path serves all LOBs at any scale.
"""

__all__ = ["config"]
