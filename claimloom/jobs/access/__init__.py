"""Section-level access tables and audits for excessive or missing access."""
