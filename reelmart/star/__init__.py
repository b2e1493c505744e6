"""The star schema: table definitions, the two rule sets, and builders for dimensions, bridges and facts."""
