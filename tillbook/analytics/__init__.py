"""Reports and audits over the input feeds and serving tables, implemented as DataFrame transformations."""
