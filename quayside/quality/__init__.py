"""Data tests, audits and the quality gate that blocks failing builds from being published."""
