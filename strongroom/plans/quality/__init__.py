"""Data quality tests and audits. They report issues without modifying or dropping rows."""
