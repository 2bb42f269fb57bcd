"""Composite dataflows: curation, dimensions, the sales fact, the star build, reports and audits."""
