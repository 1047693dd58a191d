"""quaytrace: cargo milestone tracking for a sea port, built on Spark.

Customs declarations and receipts, terminal reports and database change
feeds arrive as JSON envelopes. The jobs in this package decode them,
normalise identifiers, correlate declarations with receipts, enrich rows
from the key/field/value dimension export, and keep the latest milestone
of every bill of lading, container and vessel call. Every job is a plain
DataFrame transformation, so the same code runs as a batch rebuild over the
whole history or inside a Structured Streaming micro-batch.
"""

__version__ = "0.1.0"
