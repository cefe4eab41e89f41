"""wattpanel: a Spark warehouse and panel-analytics library for entity-by-month data.

It lands messy facility exports and paged API extracts, conforms them to declared
schemas, merges them into raw, stage and star-schema layers with repeatable upserts,
gates every layer with data-quality checks, imputes missing facility capacity with
cross-validated models, and estimates two-way fixed-effects regressions with robust,
clustered and kernel standard errors. Every step is a DataFrame transformation.
"""

__version__ = "0.1.0"
