"""DataFrame steps: review, log and purchase cleaning, joins and reports."""
